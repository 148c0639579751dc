"""DuckDB SQL reference implementations of selected corpus queries, used by the tests to verify results."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent

REVISITED_PAGES_SQL = (_SQL_DIR / "revisited_pages.sql").read_text(encoding="utf-8")
BENCHMARK_HITS_SQL = (_SQL_DIR / "benchmark_hits.sql").read_text(encoding="utf-8")
