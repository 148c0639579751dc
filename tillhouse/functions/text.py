"""String normalisation for names, regions and categories."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def capitalize(text: Column) -> Column:
    """Title-case the first character and lower-case the rest: 'new YORK' gives 'New york'.

    The entire string is lower-cased because some case mappings, such as the Greek final sigma, depend on context.
    """
    first_char = F.substring(text, 1, 1)
    return F.concat(
        F.initcap(first_char),
        F.substr(F.lower(text), F.length(F.lower(first_char)) + 1),
    )


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches `pattern`. Unlike a `$` anchor, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")
