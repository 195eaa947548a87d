"""Arithmetic that behaves the same whether or not the session runs in ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType


def shift_key(
    key: Column, offset: Column, key_type: DataType | str = "bigint"
) -> Column:
    """Return `key + offset` as `key_type`. Null keys stay null, and overflow raises an error instead of wrapping."""
    # Unsigned 64-bit ids are read as decimals and may not fit in a bigint.
    widened_key = key if isinstance(key_type, DecimalType) else key.cast("bigint")
    shifted_key = F.try_add(widened_key, offset).try_cast(key_type)
    overflow_error = F.raise_error(
        F.format_string("key %s overflows when it is raised by %s", key, offset)
    )
    return F.when(key.isNotNull(), F.coalesce(shifted_key, overflow_error))


def truncate_toward_zero(amount: Column) -> Column:
    """Truncate a double of any magnitude toward zero. Null, NaN and infinite values become 0."""
    return F.coalesce(F.nanvl(amount - amount % 1, F.lit(0.0)), F.lit(0.0))
