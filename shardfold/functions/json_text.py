"""Helpers for JSON arrays stored in string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# By default, Spark's JSON parser is more permissive than RFC 8259 and imposes its own size limits.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
}
_WHITESPACE = r"[ \t\r\n]*+"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'


def is_bracketed(text: Column) -> Column:
    """Check whether the string is enclosed in square brackets after trimming spaces."""
    trimmed = F.trim(text)
    return trimmed.startswith("[") & trimmed.endswith("]")


def concat_json_arrays(*arrays: Column) -> Column:
    """Concatenate JSON arrays in order without parsing their elements.

    Elements are copied verbatim, preserving field order, escapes and number formats. Nulls and
    strings without enclosing brackets are skipped.
    """
    return F.concat(
        F.lit("["), F.concat_ws(", ", *map(_extract_array_body, arrays)), F.lit("]")
    )


def _extract_array_body(text: Column) -> Column:
    trimmed = F.trim(text)
    body = F.trim(trimmed.substr(F.lit(2), F.length(trimmed) - 2))
    return F.when(is_bracketed(text) & (body != ""), body)


def json_array_error(text: Column) -> Column:
    """Return null for a valid JSON array, otherwise `missing`, `malformed` or `not_array`."""
    return (
        F.when(text.isNull() | text.rlike(rf"\A{_WHITESPACE}\z"), "missing")
        .when(~_is_valid_json(text), "malformed")
        .when(~text.rlike(rf"\A{_WHITESPACE}\["), "not_array")
    )


def _is_valid_json(text: Column) -> Column:
    # The parser stops after one value and ignores trailing content. To detect that, embed the input in an
    # object as both a field value and an array element, followed by its digest as a sentinel. Only a single,
    # complete value is valid in both positions and lets the parser reach the digest.
    digest = F.md5(text)
    wrapped = F.concat(
        F.lit('{"a":'),
        text,
        F.lit(',"b":['),
        text,
        F.lit('],"digest":"'),
        digest,
        F.lit('"}'),
    )
    return F.from_json(wrapped, "digest string", _STRICT_JSON_OPTIONS)[
        "digest"
    ].eqNullSafe(digest)


def parse_integer_records(text: Column, fields: Sequence[str]) -> Column:
    """Parse a JSON array into structs, keeping objects whose `fields` are all 32-bit integer literals.

    Other elements are dropped. Returns null if the input is not a valid JSON array.
    """
    # Parsing a value as a string strips its quotes, making "7" indistinguishable from 7. Replace all
    # string values with empty strings to prevent this, leaving field names intact.
    string_pattern = rf'("{_STRING_BODY}"{_WHITESPACE}:)|("){_STRING_BODY}(")'
    elements = F.from_json(
        F.regexp_replace(text, string_pattern, "$1$2$3"),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    string_schema = ", ".join(f"`{field}` string" for field in fields)
    objects = F.transform(
        elements,
        lambda element: F.from_json(element, string_schema, _STRICT_JSON_OPTIONS),
    )
    records = F.transform(
        objects,
        lambda item: F.struct(*(item[f].try_cast("int").alias(f) for f in fields)),
    )
    valid_records = F.filter(
        records,
        lambda record: F.forall(F.array(*(record[f] for f in fields)), F.isnotnull),
    )
    return F.when(json_array_error(text).isNull(), valid_records)


def to_lossless_json(row: Column) -> Column:
    """Serialize a struct to JSON, preserving the microsecond precision that Spark's default formats drop."""
    ntz_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    return F.to_json(
        row, {"timestampNTZFormat": ntz_format, "timestampFormat": f"{ntz_format}XXX"}
    )
