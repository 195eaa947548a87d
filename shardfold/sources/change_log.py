"""The change data capture (CDC) log of changes that each shard committed after its dump.

Each change has a per-shard `seq`, a `committed_at`, a `table_name`, and the row images `before_row` and
`after_row`. Inserts have no `before_row` and deletes have no `after_row`. The row images of all tables share
one struct type, with a field for every column name. A redelivered change has the same `seq` as the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shardfold.functions.json_text import to_lossless_json
from shardfold.merge import SHARD, TABLE
from shardfold.operators.changes import AFTER, BEFORE
from shardfold.sources.shards import PACKED, Fleet

SEQ = "seq"


def get_table_changes(log_df: DataFrame, fleet: Fleet, name: str) -> DataFrame:
    """Return a stored table's changes: `shard`, `table_name`, `seq`, and `before`/`after` cast to its schema."""
    table_filter = (
        ~F.col(TABLE).isin(*fleet.tables) if name == PACKED else F.col(TABLE) == name
    )
    schema = fleet.stored[name].schema
    return log_df.filter(table_filter).select(
        SHARD,
        TABLE,
        SEQ,
        *(_image(side, schema).alias(side) for side in (BEFORE, AFTER)),
    )


def to_change_events(log_df: DataFrame, fleet: Fleet) -> DataFrame:
    """Return all changes with their row images serialized as JSON, each limited to its own table's columns."""

    def serialize_image(side: str) -> Column:
        images = {
            name: to_lossless_json(_image(side, df.drop(SHARD, TABLE).schema))
            for name, df in fleet.stored.items()
        }
        image = images.pop(PACKED, to_lossless_json(F.col(f"{side}_row")))
        for name, table_image in images.items():
            image = F.when(F.col(TABLE) == name, table_image).otherwise(image)
        return image.alias(side)

    return log_df.select(
        TABLE, SHARD, SEQ, serialize_image(BEFORE), serialize_image(AFTER)
    )


def _image(side: str, schema: StructType) -> Column:
    raw_image = F.col(f"{side}_row")

    def get_value(column: str) -> Column:
        if column in (SHARD, TABLE):
            return F.col(column)
        # The shared `id` field is numeric, so string IDs are stored in `text_id`.
        return raw_image[
            (
                "text_id"
                if column == "id" and isinstance(schema[column].dataType, StringType)
                else column
            )
        ]

    return F.when(
        raw_image.isNotNull(),
        F.struct(*(get_value(f.name).cast(f.dataType).alias(f.name) for f in schema)),
    )
