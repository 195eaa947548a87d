"""Replace personal data (PII) with format-preserving pseudonyms.

Each value is first validated by checksum, range or calendar checks. It is then permuted, under a secret
key, among the valid values of its format. As a result, equal values stay linked across documents without
a lookup table or shuffle, distinct values never collide, pseudonyms pass the same validation, and character
offsets are preserved. Matches that fail validation are left unchanged. As in any permutation, a value can
map to itself by chance. No-break spaces and hyphens are matched as their ASCII equivalents and preserved.
Ambiguous formats, such as nine bare digits, match only after a label like "SSN:" or "Tel.".

Null and empty texts are returned unchanged, with no findings. Long texts are scanned in full. When two
formats match at the same offset, the first in `FORMATS` that validates takes precedence. Rows are processed
independently, so null ids, duplicate rows and empty tables pass through. Only `doc_id` and `text` are read.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from ipaddress import AddressValueError, IPv6Address
from string import ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shardfold.llm.feistel import FeistelCipher
from shardfold.llm.workers import ship_package

_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_MONTHS = "January February March April May June July August September October November December".split()
# Month abbreviations, keyed by length (three or four letters).
_SHORT_MONTHS = {
    3: [name[:3] for name in _MONTHS],
    4: [name.replace("September", "Sept") for name in _MONTHS],
}
_MAX_LABEL_LENGTH = 40
# Valid IPv4 octet values, keyed by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Email addresses may contain Latin, Greek and Cyrillic letters. Scripts written without spaces are
# excluded, since a match in such text would also capture the surrounding words.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ſΆΈ-ώЀ-џ"
# Lowercase ASCII, Latin-1, Latin Extended-A, Greek and Cyrillic letters that round-trip through uppercase.
_LOWERCASE_ALPHABETS = [
    "".join(
        c
        for c in map(chr, range(ord(first), ord(last) + 1))
        if c.upper() != c == c.upper().lower()
    )
    for first, last in ("az", "àÿ", "āž", "άώ", "аџ")
]
_ALPHABET_BY_SYMBOL = {
    symbol: alphabet
    for alphabet in (digits, *_LOWERCASE_ALPHABETS)
    for symbol in alphabet
}
# Unicode separators used in typeset numbers: no-break, figure, thin and narrow spaces, hyphens and the figure dash.
_SEPARATOR_TO_ASCII = dict.fromkeys("\u00a0\u2007\u2009\u202f", " ") | dict.fromkeys(
    "\u2010\u2011\u2012", "-"
)
_FINDING_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "length": pa.int64()}
)
_RESULT_ARROW_TYPE = pa.struct(
    {"text": pa.string(), "findings": pa.list_(_FINDING_ARROW_TYPE)}
)


def pseudonymise(docs: DataFrame, key: bytes, *, restore: bool = False) -> DataFrame:
    """Return one row per document: doc_id, the pseudonymised text, and `findings` (kind, start, length).

    With `restore`, the same key maps pseudonyms back to the original values.
    """
    result = _build_pseudonym_column(
        docs.sparkSession, FeistelCipher(key, inverse=restore)
    )
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")


def with_pseudonyms(docs: DataFrame, key: bytes, *, restore: bool = False) -> DataFrame:
    """Replace `text` as `pseudonymise` does. All other columns are preserved and are not scanned."""
    return docs.withColumn(
        "text",
        _build_pseudonym_column(docs.sparkSession, FeistelCipher(key, inverse=restore))[
            "text"
        ],
    )


def _build_pseudonym_column(spark: SparkSession, cipher: FeistelCipher) -> Column:
    """Build a struct column with each row's pseudonymised `text` and its `findings`."""
    ship_package(spark)

    @F.arrow_udf(from_arrow_type(_RESULT_ARROW_TYPE))
    def pseudonymise_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (replace_personal_data(text.as_py(), cipher) for text in texts),
            _RESULT_ARROW_TYPE,
            size=len(texts),
        )

    return pseudonymise_udf(F.make_valid_utf8(F.col("text").cast("string")))


def replace_personal_data(
    text: str | None, cipher: FeistelCipher
) -> tuple[str | None, list[tuple[str, int, int]]]:
    if text is None:
        return None, []
    normalized = text
    for unicode_sep, ascii_sep in _SEPARATOR_TO_ASCII.items():
        normalized = normalized.replace(unicode_sep, ascii_sep)
    candidates = sorted(
        (match.start(), precedence, pii_format.kind, pseudonym)
        for start, end in _find_candidate_spans(normalized)
        for precedence, pii_format in enumerate(FORMATS)
        for match in pii_format.pattern.finditer(normalized, start, end)
        if pii_format.is_announced(match)
        and (pseudonym := pii_format.permute(match, cipher))
    )
    parts, findings, cursor = [], [], 0
    for start, _, kind, pseudonym in candidates:
        if start >= cursor:
            parts.append(text[cursor:start])
            findings.append((kind, start, len(pseudonym)))
            cursor = start + len(pseudonym)
            parts += (
                old if old in _SEPARATOR_TO_ASCII else new
                for old, new in zip(text[start:cursor], pseudonym)
            )
    return "".join([*parts, text[cursor:]]), findings


def luhn_remainder(number: str) -> int:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4])) % 97


def _find_candidate_spans(text: str) -> Iterable[tuple[int, int]]:
    """Return the spans of lines containing a digit or an at sign. No format can match elsewhere."""
    return (
        (text.rfind("\n", 0, match.start()) + 1, match.end())
        for match in re.finditer(r"[0-9@].*", text)
    )


def _extract_alphanumerics(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _restore_format(symbols: Iterable[str], template: str) -> str:
    """Replace the letters and digits in `template` with `symbols`, preserving separators."""
    replacements = iter(symbols)
    return "".join(next(replacements) if char.isalnum() else char for char in template)


def _permute_positions(
    value: str, alphabets: Mapping[int, str], cipher: FeistelCipher, tweak: str
) -> str:
    """Permute the symbols at the given positions, each within its lowercase alphabet, preserving case."""
    symbols = list(value)
    permuted = cipher.symbols(
        [value[pos].lower() for pos in alphabets], list(alphabets.values()), tweak
    )
    for pos, replacement in zip(alphabets, permuted):
        symbols[pos] = replacement.upper() if value[pos].isupper() else replacement
    return "".join(symbols)


def _permute_card_number(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Permute a card number, preserving the first digit, which identifies the card scheme.

    The Luhn validity of the first 16 digits is also preserved, as it distinguishes a card plus CVV from a longer card.
    """
    number = _extract_alphanumerics(match[0])
    if luhn_remainder(number):
        return None

    def build_card_number(middle: Iterable[str]) -> str:
        payload = number[0] + "".join(middle)
        return payload + str(-luhn_remainder(payload + "0") % 10)

    def preserves_prefix_validity(middle: Iterable[str]) -> bool:
        return bool(luhn_remainder(build_card_number(middle)[:16])) == bool(
            luhn_remainder(number[:16])
        )

    permuted = cipher.symbols(
        number[1:-1],
        [digits] * (len(number) - 2),
        f"card {number[0]}",
        preserves_prefix_validity,
    )
    return _restore_format(build_card_number(permuted), match[0])


def _permute_iban(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Permute an IBAN, preserving the country code."""
    iban = _extract_alphanumerics(match[0])
    if (
        not 15 <= len(iban) <= 34
        or not "02" <= iban[2:4] <= "98"
        or iban_remainder(iban) != 1
    ):
        return None
    country = iban[:2]
    alphabets = [digits if symbol in digits else ascii_uppercase for symbol in iban[4:]]
    bban = "".join(cipher.symbols(iban[4:], alphabets, f"iban {country}"))
    return _restore_format(
        f"{country}{98 - iban_remainder(f'{country}00{bban}'):02d}{bban}", match[0]
    )


def _permute_ssn(match: re.Match, cipher: FeistelCipher) -> str | None:
    def is_valid_ssn(symbols: Iterable[str]) -> bool:
        return bool(
            re.fullmatch(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}", "".join(symbols))
        )

    number = _extract_alphanumerics(match[0])
    return (
        _restore_format(
            cipher.symbols(number, [digits] * 9, "ssn", is_valid_ssn), match[0]
        )
        if is_valid_ssn(number)
        else None
    )


def _permute_phone_number(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Permute at most the last ten digits, so a number stays linked with and without its country code."""
    number = _extract_alphanumerics(match[0])
    if not 8 <= len(number) <= 15:
        return None
    prefix_length = max(len(match["country"] or ""), len(number) - 10)
    subscriber = cipher.symbols(
        number[prefix_length:], [digits] * (len(number) - prefix_length), "phone"
    )
    return _restore_format([*number[:prefix_length], *subscriber], match[0])


def _permute_ipv4_address(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Permute an IPv4 address. The endpoints of a range are permuted independently."""
    pseudonyms = []
    for address in match[0].split("-"):
        parts = address.split(".")
        octets, alphabets = [int(part) for part in parts], [
            _OCTETS[len(part)] for part in parts
        ]
        if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
            return None
        pseudonyms.append(".".join(map(str, cipher.symbols(octets, alphabets, "ip"))))
    return "-".join(pseudonyms)


def _permute_ipv6_address(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Permute an IPv6 address after its first digit. Leading zeros are kept so full and short forms stay linked."""
    try:
        IPv6Address(match[0])
    except AddressValueError:
        return None
    alphabets = {
        pos: (
            "abcdef"
            if match[0][pos].isalpha()
            else digits[1:] if pos == group.start() else digits
        )
        for group in re.finditer("[^0:][^:]*", match[0])
        for pos in range(max(group.start(), 1), group.end())
    }
    return _permute_positions(match[0], alphabets, cipher, "ipv6")


def _permute_email(match: re.Match, cipher: FeistelCipher) -> str:
    """Permute an email address, keeping the TLD. Host labels are permuted separately so shared domains stay linked."""

    def permute_part(part: str, tweak: str) -> str:
        symbols = enumerate(map(str.lower, part))
        alphabets = {
            pos: _ALPHABET_BY_SYMBOL[symbol]
            for pos, symbol in symbols
            if symbol in _ALPHABET_BY_SYMBOL
        }
        return _permute_positions(part, alphabets, cipher, tweak)

    *labels, tld = match["host"].split(".")
    host = ".".join([*(permute_part(label, "host") for label in labels), tld])
    return f"{permute_part(match['mailbox'], 'mailbox')}@{host}"


def _ordinal_suffix(day: int) -> str:
    return {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}.get(
        day, "th"
    )


def _permute_date(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Permute a date. It gets the same pseudonym in every format that can render it with unchanged field widths.

    Other formats, such as one with a single-digit month, cycle-walk to the next date in the permutation that fits.
    """
    month = match["month"]
    is_named_month = match["month"].isalpha()
    apply_case = (
        str.upper if month.isupper() else str.lower if month.islower() else str.title
    )
    month_names = [apply_case(name) for name in _SHORT_MONTHS.get(len(month), _MONTHS)]
    fields = sorted(
        filter(match.groupdict().get, ("year", "month", "day", "ending")),
        key=match.start,
    )
    is_day_first_with_slashes = "/" in match[0] and match.start("day") == match.start()

    def format_field(value: date, field: str) -> str:
        if field == "ending":
            return _ordinal_suffix(value.day)
        number = getattr(value, field)
        return (
            month_names[number - 1]
            if is_named_month and field == "month"
            else str(number).zfill(len(match[field]))
        )

    def format_date(ordinals: list[int]) -> str:
        value = date.fromordinal(ordinals[0])
        parts = []
        cursor = match.start()
        for field in fields:
            parts += [
                match.string[cursor : match.start(field)],
                format_field(value, field),
            ]
            cursor = match.end(field)
        return "".join([*parts, match.string[cursor : match.end()]])

    def fits_format(ordinals: list[int]) -> bool:
        value = date.fromordinal(ordinals[0])
        is_unambiguous = not is_day_first_with_slashes or value.day > 12
        return is_unambiguous and all(
            len(format_field(value, field)) == len(match[field]) for field in fields
        )

    try:
        parsed_date = date(
            int(match["year"]),
            month_names.index(month) + 1 if is_named_month else int(month),
            int(match["day"]),
        )
    except ValueError:
        return None
    ordinals = [parsed_date.toordinal()]
    is_valid = (
        ordinals[0] in _DATE_ORDINALS
        and fits_format(ordinals)
        and format_date(ordinals) == match[0]
    )
    return (
        format_date(cipher.symbols(ordinals, [_DATE_ORDINALS], "date", fits_format))
        if is_valid
        else None
    )


@dataclass(frozen=True)
class PiiFormat:
    """A detectable PII format. `permute` returns a same-length pseudonym, or None if the match is invalid."""

    kind: str
    pattern: re.Pattern
    permute: Callable[[re.Match, FeistelCipher], str | None]
    label: re.Pattern | None = None

    def is_announced(self, match: re.Match) -> bool:
        """Return True if the match is preceded by the format's label, or if no label is required."""
        start = match.start()
        return self.label is None or bool(
            self.label.search(match.string, max(0, start - _MAX_LABEL_LENGTH), start)
        )


def _compile_label_pattern(keywords: str) -> re.Pattern:
    """Compile a regex matching one of the keywords plus the usual separators between a label and its value."""
    return re.compile(
        rf"(?<![\w.@])(?:{keywords})\.?(?: number| no\.?)?(?: is)?[ \t\"':：#=]{{0,4}}\Z",
        re.ASCII | re.I,
    )


def _compile_number_pattern(pattern: str) -> re.Pattern:
    """Compile `pattern` so it can't match inside a longer word or number. A time or phone extension may follow."""
    return re.compile(
        rf"(?<![\w+])(?<!\d[.-])(?:{pattern})(?:(?=T\d\d:|x\d)|(?!\w|[.-]\d))", re.ASCII
    )


_MAILBOX = rf"(?<![{_LETTERS}\w.%+-])(?P<mailbox>[{_LETTERS}\w.%+-]{{1,64}}+)"
_HOST = rf"(?P<host>(?:[{_LETTERS}\d-]{{1,63}}+\.){{1,127}}[{_LETTERS}]{{2,24}})(?![{_LETTERS}\w])"
_NORTH_AMERICAN_PHONE = r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
_DAY = r"(?P<day>\d\d?)"
_MONTH = r"(?P<month>\d\d?)"
_YEAR = r"(?P<year>\d{4})"
_ORDINAL_DAY = rf"{_DAY}(?P<ending>st|nd|rd|th)?"
_NAMED_MONTH = r"(?P<month>[ADFJMNOS](?:[a-z]{2,8}|[A-Z]{2,8})|[adfjmnos][a-z]{2,8})\.?"
_IPV4 = r"\d{1,3}(?:\.\d{1,3}){3}"
# The trunk prefix is captured as the country code. Values formatted like dates or SSNs are excluded.
_NATIONAL_PHONE = r"(?!\d{2,3}[-/]\d\d?[-/]\d{4}(?!\d))(?P<country>0)(?:[ /-]?\d){8,11}"
_SOCIAL_SECURITY_LABEL = _compile_label_pattern("ssn|social security")
_PHONE_LABEL = _compile_label_pattern(
    "t[eé]l|(?:t[eé]l[eé])?phone|tel[eé]fono?|mobile?|fax|电话"
)

# Dates with slashes are parsed month first, unless the first number can only be a day.
FORMATS = (
    PiiFormat("email", re.compile(f"{_MAILBOX}@{_HOST}", re.ASCII), _permute_email),
    PiiFormat(
        "iban",
        _compile_number_pattern(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
        ),
        _permute_iban,
    ),
    PiiFormat(
        "iban",
        _compile_number_pattern(r"[A-Z]{2}\d\d(?: [A-Z\d]{4}){3,7}"),
        _permute_iban,
    ),
    PiiFormat(
        "card",
        _compile_number_pattern(
            r"[2-6]\d{3}(?:\d{9,15}|([ -])\d{4}\1\d{4}\1\d{4}|([ -])\d{6}\2\d{4,5})"
        ),
        _permute_card_number,
    ),
    PiiFormat(
        "card",
        _compile_number_pattern(r"[2-6]\d{3}([ -])\d{4}\1\d{4}\1\d{4}\1\d{3}"),
        _permute_card_number,
    ),
    PiiFormat("ssn", _compile_number_pattern(r"\d{3}-\d\d-\d{4}"), _permute_ssn),
    PiiFormat(
        "ssn",
        _compile_number_pattern(r"\d{3}( ?)\d\d\1\d{4}"),
        _permute_ssn,
        _SOCIAL_SECURITY_LABEL,
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(
            rf"{_YEAR}(?P<separator>[-/.]){_MONTH}(?P=separator){_DAY}"
        ),
        _permute_date,
    ),
    PiiFormat(
        "date", _compile_number_pattern(rf"{_MONTH}/{_DAY}/{_YEAR}"), _permute_date
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(
            rf"{_DAY}(?P<separator>[-/.]){_MONTH}(?P=separator){_YEAR}"
        ),
        _permute_date,
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(
            rf"{_ORDINAL_DAY}(?: of |[ -]){_NAMED_MONTH},?[ -]{_YEAR}"
        ),
        _permute_date,
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(rf"{_NAMED_MONTH} {_ORDINAL_DAY},? {_YEAR}"),
        _permute_date,
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(rf"{_YEAR}年{_MONTH}月{_DAY}[日号]"),
        _permute_date,
    ),
    PiiFormat(
        "ip", _compile_number_pattern(rf"{_IPV4}(?:-{_IPV4})?"), _permute_ipv4_address
    ),
    PiiFormat(
        "ip",
        _compile_number_pattern(r"(?i:[23f][\da-f]{3}(?:::?[\da-f]{1,4}){2,7})"),
        _permute_ipv6_address,
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(
            rf"(?:\+?(?P<country>1)[ .-]?)?{_NORTH_AMERICAN_PHONE}"
        ),
        _permute_phone_number,
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(
            r"\+(?P<country>[1-9]\d{0,2}(?=[ .(-])|[1-9])(?:[ .()-]{0,2}\d){5,14}"
        ),
        _permute_phone_number,
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(_NATIONAL_PHONE),
        _permute_phone_number,
        _PHONE_LABEL,
    ),
)
