"""Parse file contents as text: lines, email addresses and ``key: value`` metadata."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    col,
    get,
    lit,
    nullif,
    regexp_count,
    regexp_extract_all,
    replace,
    rlike,
    split,
    substring_index,
    try_element_at,
    try_validate_utf8,
)

# The email address format accepted in access files and the sign-up sheet.
EMAIL_PATTERN = r"[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+"

# The characters with the Unicode White_Space property.
WHITE_SPACE = "".join(
    chr(code)
    for code in (
        *range(0x09, 0x0E),
        *(0x20, 0x85, 0xA0, 0x1680),
        *range(0x2000, 0x200B),
        *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)

# A metadata file with both keys describes the study itself rather than one of its data files.
IDENTIFIER_KEY = "cancer_study_identifier"
STUDY_TYPE_KEY = "type_of_cancer"

# Unlike ``^`` and ``$``, these anchors treat only CR and LF as line breaks.
_LINE_START = r"(?<![^\r\n])"
_LINE_END = r"(?![^\r\n])"


def named(column_name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + column_name.replace("`", "``") + "`")


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array literal of the distinct ``values``, typed ``array<string>`` even if empty."""
    return lit(sorted(set(values))).cast("array<string>")


def utf8_text(body: Column) -> Column:
    """Decode a body as UTF-8, preserving any byte order mark. Return null if it is invalid."""
    return try_validate_utf8(body.cast("string"))


def lines(text: Column | str) -> Column:
    """Split text on CR and LF, dropping empty lines but keeping whitespace-only lines."""
    # Splitting on a single literal character avoids compiling a regex for every row.
    return array_remove(split(replace(text, lit("\r"), lit("\n")), "\n"), "")


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` would only remove spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_email(text: Column | str) -> Column:
    """Check whether the entire text is a single email address."""
    return rlike(text, lit(rf"\A{EMAIL_PATTERN}\z"))


def bad_line_count(text: Column | str) -> Column:
    """Count access file lines that are not a valid email once stripped; null if text is null."""
    padding = r"[\p{IsWhite_Space}&&[^\r\n]]*+"
    valid_line = rf"{padding}{EMAIL_PATTERN}{padding}{_LINE_END}"
    return regexp_count(text, lit(rf"{_LINE_START}(?!{valid_line})[^\r\n]"))


def is_valid_access(body: Column) -> Column:
    """Check whether a body is valid UTF-8 and all non-empty lines, if any, are email addresses.

    The byte search comes first so that large data files are never decoded.
    """
    raw = body.cast("string")
    may_be_blank = (raw == "") | raw.startswith("\r") | raw.startswith("\n")
    return (may_be_blank | raw.contains("@")) & bad_line_count(
        utf8_text(body)
    ).eqNullSafe(0)


def parse_meta_line(line: Column | str) -> dict[str, Column]:
    """Parse a metadata line into ``meta_key`` and two variants of its value, all untrimmed.

    Tools handle colons in the value differently: ``value_full`` removes them and keeps the rest,
    while ``value_short`` truncates at the first. Both are null if the line has no colon.
    """
    parts = split(line, ":", 2)
    value = get(parts, 1)
    return {
        "meta_key": get(parts, 0),
        "value_full": replace(value, lit(":")),
        "value_short": substring_index(value, ":", 1),
    }


def has_key(body: Column, key: str) -> Column:
    """Check whether a body is valid UTF-8 and contains a line for ``key``.

    The byte search comes first so that large data files are never decoded.
    """
    has_line = utf8_text(body).rlike(_key_pattern(key))
    return body.cast("string").contains(key) & has_line.eqNullSafe(True)


def is_study_meta(body: Column) -> Column:
    """Check whether a body is valid UTF-8 and contains both study keys."""
    return has_key(body, STUDY_TYPE_KEY) & has_key(body, IDENTIFIER_KEY)


def study_identifier(text: Column | str) -> Column:
    """Extract the stripped short value of the last identifier line; null if empty or missing."""
    pattern = _key_pattern(IDENTIFIER_KEY) + r":?([^:\r\n]*)"
    values = regexp_extract_all(text, lit(pattern), 1)
    return nullif(strip(try_element_at(values, lit(-1))), lit(""))


def _key_pattern(key: str) -> str:
    """Build a regex matching ``key`` at the start of a line, followed by a colon or line end."""
    return rf"{_LINE_START}{key}(?![^:\r\n])"
