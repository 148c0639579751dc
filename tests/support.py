"""Helpers for building small tables and for comparing results."""

import math
import re
from collections.abc import Callable, Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.extract import SCHEMAS

# Columns the reference SQL cannot reproduce, mapped to the regex their values must match.
NONDETERMINISTIC_COLUMNS = {"message": r"(?s)pipeline_.+", "sale_id": r"-?\d+"}


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    """Create a small DataFrame. `schema` is a DDL string or the name of an extract table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*[column.to_pylist() for column in table.columns], strict=True)
    )


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence,
    dtype: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    indexed_df = frame(spark, f"place int, value {dtype}", *enumerate(values))
    return [
        result
        for _, result in collect_rows(
            indexed_df.select("place", function(F.col("value")))
        )
    ]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against an extract and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        relation = connection.sql(sql)
        return list(relation.columns), relation.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that `df` matches the SQL result, tolerating float summation-order error. Return the row count."""
    columns, expected = run_sql(sql, data_dir)
    table = df.toArrow()
    assert [name for name in df.columns if name in columns] == columns
    for name in set(df.columns) - set(columns):
        values = table[name].to_pylist()
        assert all(
            re.fullmatch(NONDETERMINISTIC_COLUMNS[name], str(value)) for value in values
        ), name
        assert len(set(values)) == len(values) or name == "message", name

    # Sort by non-float columns first, so rounding differences cannot change which rows are compared.
    column_order = sorted(
        range(len(columns)),
        key=lambda index: pa.types.is_floating(table[columns[index]].type),
    )
    actual = sort_rows(
        zip(*[table[columns[index]].to_pylist() for index in column_order], strict=True)
    )
    expected = sort_rows([row[index] for index in column_order] for row in expected)
    assert len(actual) == len(
        expected
    ), f"only on one side: {list(set(actual) ^ set(expected))[:4]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    return len(actual)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
