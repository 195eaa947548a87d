"""Synthetic documents for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.runtime import literal_table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row row_key ROW_KEY_ kept keep_id group_size origin batch digest body root fingerprint score label weight words
    start length ids piece sequence_id offset content payload role result findings match candidate item_id odd.name
""".split()


def generate_text(num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    syllables = ["ba", "ko", "ri", "men", "tu", "sa", "lé", "on", "vi", "dar"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "Twin texts tie in length"),
    (6, "Twin texts tie in length"),
    (7, "A repeated row, given three times over."),
    (7, "A repeated row, given three times over."),
    (7, "A repeated row, given three times over."),
    (7, "The same id with another text"),
    (None, "A row that has no id at all"),
    (None, "one"),
    (None, None),
    (-(2**63), "驿站 😀 É nul\0 　 <|endoftext|>"),
    (2**63 - 1, "x" * 20_000),
    (8, generate_text(150_000)),
]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return literal_table(spark, rows, schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_duckdb_query(data_dir: str, table: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table().to_pylist()


def by_id(row: tuple) -> tuple:
    """Return a sort key that orders rows by their first value, nulls last."""
    return row[0] is None, row[0] or 0
