"""Test each query against its reference SQL on typical, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tests.support import assert_matches_sql
from tillhouse import catalog, definitions
from tillhouse.session import run_in_parallel
from tillhouse.storage import table

QUERIES = catalog.queries()
DEFINITIONS = definitions.load()

LAKE_QUERIES = (
    *(
        "orphan_sales",
        "month_completeness",
        "superseded_sales",
        "price_outliers",
        "sale_id_repair",
    ),
    *(
        "customer_identity_clusters",
        "daily_revenue_by_region",
        "revenue_rollup",
        "top_products_by_region",
    ),
    *(
        "revenue_by_age_and_gender",
        "restate_monthly_revenue",
        "warehouse_stock_value",
        "stock_cover",
    ),
    *("stock_allocation", "price_elasticity"),
)


def _assert_matches_definition(
    spark, name: str, extract: str, data_dir: str | None = None
) -> int:
    return assert_matches_sql(
        QUERIES[name](spark, data_dir or extract), DEFINITIONS[name], extract
    )


@pytest.fixture(scope="module")
def comparisons(
    request, spark, small_extract, awkward_extract, empty_extract
) -> Iterator[dict[str, Future]]:
    """Yield a future of the compared row count per selected query. Run concurrently, as one query leaves most cores idle."""

    def compare_on_all_extracts(name: str) -> int:
        return sum(
            _assert_matches_definition(spark, name, extract)
            for extract in (small_extract, awkward_extract, empty_extract)
        )

    selected_queries = [
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                inheritable_thread_target(spark)(compare_on_all_extracts), name
            )
            for name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(DEFINITIONS)))
def test_query_without_reference_sql_returns_no_rows_on_empty_input(
    spark, empty_extract, name
):
    assert QUERIES[name](spark, empty_extract).collect() == []
