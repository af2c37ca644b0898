"""Column expressions that turn text fields into typed values.

Spark's own casts are forgiving: they trim white space (a carriage return
included) and accept forms such as ``1e3`` for doubles. Text files here follow a
stricter grammar, so every field is first matched against a pattern and only then
cast; a field that fails either step is null. Java patterns need ``\\z`` for "end
of input": ``$`` would also match before a final carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign, then ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal field: optional sign, then NaN, Infinity, or digits with an optional
# fraction and exponent (at least one digit before or after the point).
DECIMAL_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
# A line that holds only white space (space, tab, newline, vertical tab, form feed, CR).
BLANK_PATTERN = r"^[ \t\n\x0B\f\r]*\z"
# Characters up to U+0020, trimmed from both ends of a decimal field.
CONTROL_OR_SPACE = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def is_blank(line: Column) -> Column:
    """True for an empty line or one of white space only."""
    return line.rlike(BLANK_PATTERN)


def strict_long(field: Column) -> Column:
    """The signed 64-bit integer a field spells, or null.

    Null when the field is missing, has any character besides an optional leading
    sign and ASCII digits, or lies outside the signed 64-bit range. Leading zeros and
    a leading ``+`` do not change the value.
    """
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def strict_double(field: Column) -> Column:
    """The double nearest to a decimal field, or null.

    The field is trimmed of characters up to U+0020 first. NaN and the infinities
    are kept as values.
    """
    trimmed = F.regexp_replace(field, CONTROL_OR_SPACE, "")
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def split_fields(line: Column, sep: str = ",") -> Column:
    """All fields of a line, empty ones included."""
    return F.split(line, _regex_literal(sep), -1)


def split_without_trailing_empties(line: Column, sep: str = ",") -> Column:
    """Fields of a line after trailing empty fields are dropped.

    A line of separators only has no fields at all.
    """
    body = F.regexp_replace(line, f"(?:{_regex_literal(sep)})+\\z", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(
        F.split(body, _regex_literal(sep), -1)
    )


def field(fields: Column, position: int) -> Column:
    """The field at a 1-based position, or null when the line is shorter."""
    return F.get(fields, position - 1)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
