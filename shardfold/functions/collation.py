"""Collation rules for string comparison."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


class Collation(Enum):
    """String comparison mode. Stored values are never modified.

    `EXACT` compares code points. `LOOSE` ignores case, accents and trailing spaces, matching the default
    collations of many SQL databases.
    """

    EXACT = "exact"
    LOOSE = "loose"

    def key(self, text: Column | str) -> Column:
        """Return the collation key for comparison or grouping. Project it as a column before joining on it."""
        text = F.col(text) if isinstance(text, str) else text
        if self is Collation.EXACT:
            return text
        return F.rtrim(F.lower(_strip_accents(text)))

    def affects(self, df: DataFrame, column: str) -> bool:
        """Return whether this collation normalizes the column for comparison."""
        return self is not Collation.EXACT and isinstance(
            df.schema[column].dataType, StringType
        )

    def select_keys(self, df: DataFrame, *columns: str) -> DataFrame:
        """Select `columns`, replacing strings with their collation keys."""
        return df.select(
            *(
                self.key(name).alias(name) if self.affects(df, name) else name
                for name in columns
            )
        )


def _strip_accents(text: Column) -> Column:
    # Spark has no built-in for canonical decomposition (NFD), so call its bundled ICU library.
    # Spark may hoist the call out of the `when` below, so its input must never be null.
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    decomposed = F.java_method(
        normalizer, F.lit("decompose"), F.coalesce(text, F.lit("")), F.lit(False)
    )
    has_non_ascii = F.octet_length(text) > F.length(text)
    return F.when(has_non_ascii, F.regexp_replace(decomposed, r"\p{Mn}", "")).otherwise(
        text
    )
