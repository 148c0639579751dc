"""Silver layer: one cleaned and typed row per bronze record, keyed by the bronze record's hash.

Records that become identical after cleaning are not deduplicated, and all versions of a customer, product or stock
count are retained.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import capitalize
from tillhouse.functions.times import parse_date
from tillhouse.plans import bronze, dimensions, sale_types
from tillhouse.plans.bronze import HASH_KEY
from tillhouse.session import run_in_parallel, sized_tasks
from tillhouse.storage import Lake


@dataclass(frozen=True)
class CleaningSpec:
    """Cleaning steps for a bronze table. Steps for missing columns are skipped, and other columns pass through."""

    renames: Mapping[str, str] = field(default_factory=dict)
    rules: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    drops: tuple[str, ...] = ()

    def __call__(self, raw_df: DataFrame) -> DataFrame:
        renamed_df = raw_df.withColumnsRenamed(dict(self.renames))
        cleaned_cols = {
            name: rule(F.col(name))
            for name, rule in self.rules.items()
            if name in renamed_df.columns
        }
        return renamed_df.withColumns(cleaned_cols).drop(*self.drops)


CLEANING_RULES = {
    "customers": CleaningSpec(
        rules={
            "region": lambda region: capitalize(F.lower(region)),
            "birth_date": lambda text: parse_date(text).cast("timestamp_ntz"),
        }
    ),
    "products": CleaningSpec(renames={"sk_u": "sku"}, rules={"category": capitalize}),
    "stock": CleaningSpec(drops=("object_id",)),
    "sales": CleaningSpec(),
}

# Variant that does not lowercase the region first. Only affects a leading dotted capital I, which stays one character.
DIRECT_CASE_RULES = CLEANING_RULES | {
    "customers": CleaningSpec(
        rules={**CLEANING_RULES["customers"].rules, "region": capitalize}
    )
}

Rules = Mapping[str, CleaningSpec]


def run(lake: Lake, strict: bool = False, rules: Rules = CLEANING_RULES) -> int:
    """Run the silver stage: clean the new records in each bronze table and update the dimension tables.

    Returns the number of silver rows written. Sales that cannot be cast are quarantined; with `strict`, they fail
    the run before any sale is written.
    """

    def process_source(name: str) -> int:
        # Capture the version first, so every record these sightings reference is included in the silver update.
        sightings_version = bronze.sightings(lake, name).version()
        rows_written = update_table(lake, name, strict, rules)
        if name in dimensions.KEYS:
            dimensions.update_dimension(lake, name, sightings_version)
        return rows_written

    if not any(lake.bronze(name).exists() for name in rules):
        raise FileNotFoundError(f"There is no raw layer in {lake.root}")
    return sum(
        run_in_parallel(lake.spark, [partial(process_source, name) for name in rules])
    )


def update_table(
    lake: Lake, name: str, strict: bool = False, rules: Rules = CLEANING_RULES
) -> int:
    """Incrementally update one silver table from its bronze table."""
    source = lake.bronze(name)
    target = lake.silver(name)
    last_version = target.progress("bronze")
    version = source.version()
    if last_version == version:
        return 0
    new_df = source.changes(last_version, version)
    with sized_tasks(new_df):
        clean_df = _enforce_types(lake, name, rules[name](new_df), strict)
        progress = {"bronze": version}
        # Bronze has already deduplicated these rows by hash, so checking again would only rescan history.
        return (
            target.append(clean_df, progress)
            if last_version
            else target.insert_new(clean_df, HASH_KEY, progress)
        )


def store(lake: Lake, name: str, raw_df: DataFrame, strict: bool = False) -> int:
    """Clean raw records that bypass bronze and merge them into a silver table with no upstream bronze table."""
    return lake.silver(name).insert_new(
        _enforce_types(lake, name, CLEANING_RULES[name](raw_df), strict), HASH_KEY
    )


def _enforce_types(
    lake: Lake, name: str, clean_df: DataFrame, strict: bool
) -> DataFrame:
    if name != "sales" or not sale_types.untyped_columns(clean_df):
        return clean_df
    cast_result = sale_types.cast_sales(clean_df)
    if strict:
        return cast_result.strict()
    lake.rejected("sales").insert_new(cast_result.rejected, HASH_KEY)
    return cast_result.passed
