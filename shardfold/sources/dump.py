r"""Read and write tab-separated (TSV) table dumps, in the format SQL servers use for bulk export and load.

Dumps are UTF-8 with one record per line. `\N` represents null, and characters that would break a
line or a field are backslash-escaped. Since no record spans lines, large dumps are splittable and
can be read in parallel, unlike quoted multiline CSV.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_DELIMITER = "\t"
_NULL = r"\N"
_BACKSLASH = "\\"
# Escape sequences for characters other than the backslash itself. The byte order mark (BOM) is included
# because readers strip an unescaped BOM at the start of a file.
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\0", "\ufeff": "\\\ufeff"}


@dataclass(frozen=True)
class Dump:
    """A parsed dump: the `rows` that match the schema, and the `rejected` lines with their `file` and `problem`."""

    rows: DataFrame
    rejected: DataFrame


def write_dump(df: DataFrame, location: str) -> None:
    """Write a DataFrame as a dump. Supports string, numeric, boolean, date and timestamp columns."""
    encoded_fields = (
        (
            _escape(F.col(column.name))
            if isinstance(column.dataType, StringType)
            else F.col(column.name).cast("string")
        )
        for column in df.schema
    )
    line = F.concat_ws(
        _DELIMITER, *(F.coalesce(field, F.lit(_NULL)) for field in encoded_fields)
    )
    df.select(line).write.text(location, lineSep="\n")


def read_dump(spark: SparkSession, location: str, schema: StructType) -> Dump:
    """Read a dump with an explicit schema. Nothing is inferred, and malformed values are never coerced to null."""
    lines_df = spark.read.text(location, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("value").alias("line"),
        # Wrap the split in a generator so it runs once per line instead of being inlined into every field check.
        F.explode(F.array(F.split("value", _DELIMITER, -1))).alias("fields"),
    )
    validated_df = lines_df.withColumn("problem", _validation_error(schema))
    parsed_columns = (
        _parse_field(index, column).alias(column.name)
        for index, column in enumerate(schema)
    )
    return Dump(
        rows=validated_df.filter("problem IS NULL").select(*parsed_columns),
        rejected=validated_df.filter("problem IS NOT NULL").select(
            "file", F.col("line").cast("binary"), "problem"
        ),
    )


def _validation_error(schema: StructType) -> Column:
    """Return a line's first validation error, or null if the line is valid."""
    error = F.when(~F.is_valid_utf8("line"), "not UTF-8")
    error = error.when(F.size("fields") != len(schema), f"not {len(schema)} fields")
    for index, column in enumerate(schema):
        is_null = F.get("fields", index) == _NULL
        if not column.nullable:
            error = error.when(is_null, f"{column.name} is null")
        if not isinstance(column.dataType, StringType):
            cast_failed = ~is_null & _parse_field(index, column).isNull()
            error = error.when(
                cast_failed,
                f"{column.name} is not of type {column.dataType.simpleString()}",
            )
    return error


def _parse_field(index: int, column: StructField) -> Column:
    field = F.get("fields", index)
    value = (
        _unescape(field)
        if isinstance(column.dataType, StringType)
        else field.try_cast(column.dataType)
    )
    return F.when(field != _NULL, value)


def _escape(text: Column) -> Column:
    for character, escape in {_BACKSLASH: _BACKSLASH * 2, **_ESCAPES}.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def _unescape(field: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for character, escape in _ESCAPES.items():
            segment = F.replace(segment, F.lit(escape), F.lit(character))
        return segment

    # Split on escaped backslashes first, so that one followed by `n` isn't decoded as a newline.
    unescaped = F.array_join(
        F.transform(F.split(field, r"\\\\", -1), unescape_segment), _BACKSLASH
    )
    return F.when(field.contains(_BACKSLASH), unescaped).otherwise(field)
