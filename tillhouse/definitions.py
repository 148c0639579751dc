"""Reference implementations of the queries in plain DuckDB SQL over the tables of an extract.

Each package keeps these statements in its `sql` folder, one file per query. They favour readability over
scalability, and the tests validate the Spark jobs against them.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load(root_dir: Path = _PACKAGE_DIR) -> dict[str, str]:
    """Return the SQL for each query under `root_dir`, keyed by name, with the shared CTEs prepended."""
    shared_ctes = (_PACKAGE_DIR / "shared_definitions.sql").read_text(encoding="utf-8")
    return {
        path.stem: f"{shared_ctes}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in sorted(root_dir.glob("*/sql/*.sql"))
    }
