"""Synthetic texts and helpers for testing the corpus operators."""

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame, sort_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00\x1c\x85\u00a0",
    "İSTANBUL ΟΔΟΣ Straße e\u0301 \U0001f6d2",
    "日本語の文章" * 30,
]

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "blob",
    "row",
    "text_hash",
    "node",
    "ids",
    "to",
    "input_0",
    "a.b",
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "vas",
    "el",
    "ori",
    "ßü",
    "ñe",
    "st",
    "dra",
)


def words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows.

    Adds the input row index as `place` and a literal column for each name in `CONFLICTING_COLUMNS`.
    """
    indexed_df = frame(
        spark,
        "place int, doc_id bigint, text string",
        *[(i, *row) for i, row in enumerate(rows)],
    )
    return indexed_df.repartition(3).select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    )


def collect_in_input_order(df: DataFrame) -> list[dict]:
    """Collect rows derived from `documents` in input order, asserting that the conflicting columns are unchanged."""
    rows = sorted(df.toArrow().to_pylist(), key=lambda row: row["place"])
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return sort_rows(connection.sql(sql).fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
