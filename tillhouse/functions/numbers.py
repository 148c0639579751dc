"""Numeric parsing without silent truncation.

Each `*_fault` function returns the parse error reason, or null if the matching `parse_*` result is valid.
Leading and trailing spaces are ignored, and both null and 'NaN' are treated as missing values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import matches

INTEGER_PATTERN = r"[+-]?[0-9]+"
PLAIN_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"

_WHOLE_NUMBER_PATTERN = INTEGER_PATTERN + r"(?:\.0*)?"
_FRACTION_PATTERN = INTEGER_PATTERN + r"\.[0-9]+"
_DECIMAL_PATTERN = PLAIN_DECIMAL_PATTERN + r"(?:[eE][+-]?[0-9]+)?"


def parse_whole(text: Column) -> Column:
    """Parse a 64-bit integer without loss of precision: '7.0', '+7' and '007' give 7, while '7.5' gives null."""
    text = F.trim(text)
    return F.when(
        matches(text, _WHOLE_NUMBER_PATTERN),
        F.substring_index(text, ".", 1).try_cast("long"),
    )


def parse_decimal(text: Column) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent; return null if invalid."""
    text = F.trim(text)
    number = text.try_cast("double")
    return F.when(
        matches(text, _DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
    )


def whole_fault(text: Column) -> Column:
    """Return 'blank', 'fraction', 'overflow' or 'not_a_number' if `text` is not a valid 64-bit integer."""
    trimmed = F.trim(text)
    reason = F.when(matches(trimmed, _WHOLE_NUMBER_PATTERN), "overflow").when(
        matches(trimmed, _FRACTION_PATTERN), "fraction"
    )
    return _parse_error_reason(trimmed, parse_whole(text), reason)


def decimal_fault(text: Column) -> Column:
    """Return 'blank', 'overflow' or 'not_a_number' if `text` is not a finite decimal number."""
    trimmed = F.trim(text)
    return _parse_error_reason(
        trimmed,
        parse_decimal(text),
        F.when(matches(trimmed, _DECIMAL_PATTERN), "overflow"),
    )


def _parse_error_reason(trimmed: Column, parsed: Column, reason: Column) -> Column:
    parse_failed = parsed.isNull() & (trimmed != "NaN")
    return F.when(
        parse_failed,
        F.coalesce(F.when(trimmed == "", "blank"), reason, F.lit("not_a_number")),
    )
