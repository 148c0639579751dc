"""Test the source readers. All URLs, credentials and malformed payloads are synthetic."""

import csv
import io
import re
from unittest.mock import Mock
from urllib.error import HTTPError

import pytest

from tests.support import collect_rows
from tillhouse.plans import bronze
from tillhouse.sources import http, queries
from tillhouse.sources.extract import Extract

RESPONSE_SCHEMA = "id int, http_status int, body string"


def test_http_error_returns_status_without_body(monkeypatch):
    monkeypatch.setattr(
        http,
        "urlopen",
        Mock(side_effect=HTTPError("https://feeds.test", 503, "busy", None, None)),
    )
    assert http.http_get("https://feeds.test") == (503, None)


def _read_csv_records(spark, data_dir: str, entity: str) -> list[tuple]:
    """Parse lookup files with Python's csv module into (file_id, position, id, name, price) tuples in file order."""
    records = []
    for file_id, content in collect_rows(
        Extract(spark, data_dir).lookup_files(f"{entity}s"), "file_id", "file_bytes"
    ):
        reader = csv.DictReader(
            io.StringIO((content or b"").decode("latin-1"), newline=""), restval=""
        )
        for position, row in enumerate(reader, start=1):
            id_text = row.get(f"{entity}_id", "")
            price_text = row.get("price", "")
            entity_id = (
                int(id_text)
                if re.fullmatch("[+-]?[0-9]+", id_text) and int(id_text) < 2**63
                else None
            )
            price = (
                float(price_text)
                if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", price_text)
                else None
            )
            records.append(
                (file_id, position, entity_id, row.get(f"{entity}_name") or None, price)
            )
    return records


def _first_matches(records: list[tuple]) -> dict[str, tuple]:
    return {
        name: (entity_id, price)
        for *_, entity_id, name, price in reversed(records)
        if None not in (entity_id, name)
    }
