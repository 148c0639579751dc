from pathlib import Path

import pytest
from tests.shop import NOON, request, sale, stock_count
from tests.support import frame, collect_rows
from tillhouse.sale_entry import export, list_care, queries, stock_check


def test_name_suggestions_ignore_case_whitespace_and_unicode_form_but_not_accents(
    spark,
):
    names = ["Zoë", " ZOE\u0308", " ZOE\u0308", "Zoe"]
    requests = frame(
        spark,
        "sale_requests",
        *[request(idx, customer_name=name) for idx, name in enumerate(names)],
    )
    lookup = frame(spark, "customer_list", (1, 5, "Zoë"), (2, 6, "zoë"))
    assert collect_rows(list_care.name_suggestions(requests, lookup, "customer")) == [
        ("customer", names[1], 2, "Zoë", 5)
    ]


def test_name_suggestions_normalize_internal_whitespace(spark):
    requests = frame(spark, "sale_requests", request(1, customer_name="Ona  \tVelt"))
    suggestions = list_care.name_suggestions(
        requests, frame(spark, "customer_list", (1, 5, "Ona Velt")), "customer"
    )
    assert collect_rows(suggestions, "listed_id") == [(5,)]


def test_stock_check_covers_all_accepted_requests_even_with_unknown_stock(spark):
    accepted = [
        (request_id, NOON, product_id, 4)
        for request_id, product_id in enumerate([1, 1, 2, 3, 4])
    ]
    actual = stock_check.stock_after_requests(
        frame(
            spark,
            "request_id bigint, requested_at timestamp_ntz, product_id bigint, quantity bigint",
            *accepted,
        ),
        frame(spark, "sale_records", sale(1, quantity=3)),
        frame(
            spark, "product_id bigint, sku string", (1, "K-1"), (2, "K-2"), (3, "K-3")
        ),
        frame(
            spark, "stock_feed", stock_count(1, "K-1", 10), stock_count(2, "K-2", None)
        ),
    )
    assert collect_rows(
        actual, "request_id", "left_after", "oversells", "stock_state"
    ) == [
        (0, 3, False, "counted"),
        (1, -1, True, "counted"),
        (2, None, None, "unknown_count"),
        (3, None, None, "unstocked"),
        (4, None, None, "unknown_sku"),
    ]


def test_export_is_sorted_across_files_and_supersedes_previous_export(
    spark, tmp_path, many_partitions
):
    previous_dir = export.export_sales(
        frame(spark, "sale_records", sale(99)), str(tmp_path)
    )
    sales = [sale(day, sale_date=f"2025-01-{day} 10:00:00") for day in range(10, 30)]
    export_dir = export.export_sales(
        frame(spark, "sale_records", *sales), str(tmp_path)
    )

    files = [
        file.read_text(encoding="utf-8").splitlines()
        for file in sorted(Path(export_dir).glob("*.csv"))
    ]
    assert len(files) > 1
    assert {lines[0] for lines in files} == {
        "sale_id,customer_id,product_id,quantity,price,sale_date"
    }
    newest_first = list(range(29, 9, -1))
    assert [
        int(line.split(",")[0]) for lines in files for line in lines[1:]
    ] == newest_first
    actual = collect_rows(
        export.read_export(spark, str(tmp_path)), "row_position", "sale_id"
    )
    assert actual == list(enumerate(newest_first, start=1))
    assert export.superseded_exports(spark, str(tmp_path)) == [
        previous_dir,
        f"{previous_dir}.current",
    ]


def test_current_export_ignores_incomplete_export(spark, tmp_path):
    completed_dir = export.export_sales(
        frame(spark, "sale_records", sale(1)), str(tmp_path)
    )
    (tmp_path / "0000000002").mkdir()
    assert export.current_export(spark, str(tmp_path)) == completed_dir
