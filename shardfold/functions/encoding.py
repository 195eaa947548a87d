"""Detect and repair mojibake caused by decoding UTF-8 as Latin-1 one or more times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_mojibake(text: Column) -> Column:
    """Check whether the string's Latin-1 bytes are the valid UTF-8 encoding of a different string."""
    is_non_ascii_latin1 = text.rlike(r"\A[\x00-\x7F]*+[\x80-\xFF][\x00-\xFF]*+\z")
    return F.when(
        is_non_ascii_latin1, F.is_valid_utf8(_reinterpret_as_utf8(text))
    ).otherwise(False)


def repair_mojibake(text: Column) -> Column:
    """Return a struct of the repaired `text` and the number of incorrect decodings reversed (`layers`)."""

    def decode_layer(state: Column, _: Column) -> Column:
        decoded = F.struct(
            _reinterpret_as_utf8(state["text"]).alias("text"),
            (state["layers"] + 1).alias("layers"),
        )
        return F.when(is_mojibake(state["text"]), decoded).otherwise(state)

    # Each layer at least doubles the non-ASCII character count, so there are at most log2(length) layers.
    max_layers = F.ceil(F.log2(F.coalesce(F.length(text), F.lit(0)) + 2))
    initial_state = F.struct(text.alias("text"), F.lit(0).alias("layers"))
    return F.aggregate(F.sequence(F.lit(1), max_layers), initial_state, decode_layer)


def _reinterpret_as_utf8(text: Column) -> Column:
    return F.encode(text, "ISO-8859-1").cast("string")
