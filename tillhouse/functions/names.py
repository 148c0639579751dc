"""Snake-case column names for sources with inconsistent naming."""

import hashlib
import re
from collections import defaultdict
from collections.abc import Container

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches a run of non-alphanumeric characters, or the boundary between a lower-case letter or digit and a capital.
_WORD_BOUNDARY_PATTERN = r"[^A-Za-z0-9]+|(?<=[a-z0-9])(?=[A-Z])"


def snake_case(name: str) -> str:
    """Convert to snake case: 'sk u' -> 'sk_u', 'product_ID' -> 'product_id', 'bonusPoints' -> 'bonus_points'."""
    return re.sub(_WORD_BOUNDARY_PATTERN, "_", name.strip(" ")).lower()


def disambiguate_name(raw_name: str) -> str:
    """Convert `raw_name` to snake case with a hash suffix that distinguishes it from other spellings."""
    return snake_case(
        f"{snake_case(raw_name)}_{hashlib.md5(raw_name.encode()).hexdigest()[:8]}"
    )


def make_unique_name(raw_name: str, existing_names: Container[str]) -> str:
    """Convert to snake case, adding a hash suffix if the name is taken, empty or has the reserved '_' prefix."""
    name = snake_case(raw_name)
    return (
        name
        if name[:1].isalnum() and name not in existing_names
        else disambiguate_name(raw_name)
    )


def snake_case_of(name: Column) -> Column:
    """Convert the values of a string column using the same rules as `snake_case`."""
    return F.lower(F.regexp_replace(F.trim(name), _WORD_BOUNDARY_PATTERN, "_"))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake case, raising `ValueError` if any names collide."""
    original_names = defaultdict(list)
    for name in df.columns:
        original_names[snake_case(name)].append(name)
    collisions = [
        f"{raw} would all become {name!r}"
        for name, raw in original_names.items()
        if len(raw) > 1
    ]
    if collisions:
        raise ValueError("Column names collide: " + "; ".join(collisions))
    return df.toDF(*original_names)
