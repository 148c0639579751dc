"""Test secret findings against Python regexes, and incremental scanning with the ledger. All credentials are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_input_order,
    random_text,
)
from tests.support import frame, collect_rows
from tillhouse.llm import queries, secret_scan
from tillhouse.llm.secret_scan import BASE_RULES, RULES, ScanLedger, Rule

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "TEST" * 4


@pytest.fixture
def ledger(spark, tmp_path) -> ScanLedger:
    return ScanLedger(spark, str(tmp_path / "ledger"))


def _brute_force(text: str | None) -> list[tuple]:
    assignment = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        ("assign", *match.span(2))
        for match in re.finditer(assignment, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def _finding_spans(row: dict) -> list[tuple]:
    return [
        (finding["kind"], finding["start"], finding["end"])
        for finding in row["findings"]
    ]


def test_findings_match_brute_force(spark, ledger):
    rng = random.Random(1)
    parts = ["token", "API_key", "ſecret", "=", ": ", '"', " ", "\n", "é\U0001f511"]
    parts += [HEX, HEX[1:], ACCESS, ACCESS[:-1], "xy"]
    texts = [
        *EDGE_CASE_TEXTS,
        "secret: token: abcdefgh",
        f"token={HEX}",
        random_text(1, 50_000) + f" {ACCESS} " * 3000,
    ]
    texts += ["".join(rng.choices(parts, k=25)) for _ in range(150)]
    rows = [*enumerate(texts), (None, HEX), (1, HEX), (1, HEX)]
    actual = collect_in_input_order(
        secret_scan.find_secrets(documents(spark, rows), ledger)
    )
    assert list(map(_finding_spans, actual)) == [_brute_force(text) for _, text in rows]


def test_scans_only_new_blob_and_rule_version_pairs(spark, ledger):
    def build_history(*rows):
        return frame(spark, "path string, revision int, text string", *rows)

    initial_rows = [
        ("a.env", 1, f"x {HEX}"),
        ("a.env", 2, "pin 1234"),
        ("copy.env", 2, f"x {HEX}"),
    ]
    updated_df = build_history(
        *initial_rows, ("moved.env", 3, f"x {HEX}"), ("b.env", 3, "new")
    )
    assert [
        ledger.update(build_history(*initial_rows), BASE_RULES) for _ in range(2)
    ] == [6, 0]
    assert ledger.update(updated_df, BASE_RULES) == 3
    updated_rules = [*BASE_RULES[:2], Rule("hex", "[0-9]{4}$")]
    assert ledger.update(updated_df, updated_rules) == 3

    findings_df = secret_scan.find_secrets(updated_df, ledger, BASE_RULES).select(
        "path", "revision", F.inline("findings")
    )
    assert collect_rows(findings_df, "path", "revision", "start") == [
        ("a.env", 1, 2),
        ("copy.env", 2, 2),
        ("moved.env", 3, 2),
    ]
    assert ledger.entries().count() == 6


def test_masks_overlapping_findings_and_known_secret_formats(spark, ledger):
    private_key = (
        "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----"
    )
    cases = {
        f'é token = "{HEX}z" é{ACCESS}': 'é token = "<SECRET>" é<SECRET>',
        f"{private_key} eyJtYWRlLXVw.bWFkZS11cA.bWFkZS11cA ghp_{'T' * 36}": "<SECRET> <SECRET> <SECRET>",
        "db://ona:made-up@db.test:5432/x": "db://ona:<SECRET>@db.test:5432/x",
        "https://db.test:5432/x token: abc": "https://db.test:5432/x token: abc",
        None: None,
    }
    input_df = documents(spark, enumerate(cases)).withColumns(
        {"size": F.length("text"), "findings": F.lit(0)}
    )
    result_df = secret_scan.mask_secrets(input_df, ledger, RULES, length="size")
    assert result_df.dtypes == input_df.dtypes
    expected = [(text, text and len(text)) for text in cases.values()]
    assert [
        (row["text"], row["size"]) for row in collect_in_input_order(result_df)
    ] == expected


def test_empty_input_returns_no_findings(spark, ledger):
    assert secret_scan.find_secrets(documents(spark, []), ledger).isEmpty()


def test_query_lists_all_spans_but_hashes_only_base_rule_spans(spark, tmp_path):
    input_df = frame(spark, "doc_id bigint, text string", (1, f"token={HEX} a://b:c@d"))
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = "assign:0:30,hex:6:30"
    expected = (
        1,
        1,
        0,
        1,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},url_password:37:38",
    )
    assert collect_rows(queries.secret_findings(spark, str(tmp_path))) == [expected]


def test_assignment_spans_start_at_key_name_and_sort_by_start_offset(spark, tmp_path):
    # Fake credentials. In the second text, the hex match includes the first letter of `api_key`.
    cases = {
        "é\U0001f511 PassWord' : 'abcdef' token=abcde": "assign:3:22",
        f"{HEX}api_key={ACCESS}": "hex:0:25,assign:24:52,access:32:52",
        f"secret={HEX[:5]} {ACCESS}TOKEN=abcdef": "access:13:38,assign:33:45",
    }
    frame(spark, "doc_id bigint, text string", *enumerate(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (i, spans, hashlib.sha256(spans.encode()).hexdigest())
        for i, spans in enumerate(cases.values())
    ]
    assert (
        collect_rows(
            queries.secret_findings(spark, str(tmp_path)),
            "doc_id",
            "spans",
            "base_sha256",
        )
        == expected
    )
