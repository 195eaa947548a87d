"""Column expressions for string keys and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shardfold.functions.collation import Collation

SUFFIX_SEPARATOR = "_"


def is_blank(key: Column | str, collation: Collation = Collation.EXACT) -> Column:
    """Check whether the key equals the empty string under `collation`. Null keys return false."""
    if collation is Collation.LOOSE:
        return F.regexp_like(key, F.lit(r"^[ \p{Mn}]*+\z")).eqNullSafe(True)
    return collation.key(key).eqNullSafe("")


def has_prefix(
    key: Column | str, prefix: str, collation: Collation = Collation.EXACT
) -> Column:
    """Check whether the key starts with `prefix` under `collation`. Null keys return false."""
    return F.isnotnull(key) & collation.key(key).startswith(
        collation.key(F.lit(prefix))
    )


def append_suffix(
    name: Column | str, suffix: Column, times: Column | None = None
) -> Column:
    """Append `_<suffix>` to `name`, once or `times` times. A null name returns only the suffixes."""
    suffix_text = suffix.cast("string")
    if times is not None:
        suffix_text = F.concat(
            suffix_text,
            F.repeat(
                F.concat(F.lit(SUFFIX_SEPARATOR), suffix_text), (times - 1).cast("int")
            ),
        )
    return F.concat_ws(SUFFIX_SEPARATOR, name, suffix_text)


def collapse_repeated_suffix(name: Column | str) -> Column:
    """Collapse a repeated numeric suffix to a single occurrence: `A_1_1_1` becomes `A_1`."""
    # Reversing the name anchors the pattern at the start, which keeps matching linear on very long runs.
    duplicate_suffixes = F.regexp_extract(F.reverse(name), r"^([0-9]++_)(\1++)", 2)
    return F.left(name, F.length(name) - F.length(duplicate_suffixes))


def numeric_sort_keys(id_column: str) -> list[Column]:
    """Return sort keys that order string ids by numeric prefix, then lexicographically.

    `10` sorts after `9`, and an id without leading digits is treated as 0. Comparing the digits by
    length and then lexicographically supports numbers of any size.
    """
    digits = F.regexp_extract(id_column, "^0*([0-9]*)", 1)
    return [F.length(digits), digits, F.col(id_column)]
