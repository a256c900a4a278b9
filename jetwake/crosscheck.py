"""DuckDB reference queries for validating job results against an independent engine.

The queries live in the ``sql`` directory of each job's package, favour clarity over scalability, and expect each input
table as a view of the same name. Queries named ``..._without_ids`` omit surrogate keys, whose values are arbitrary.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_RELATIONS_PATH = _PACKAGE_DIR / "operators" / "sql" / "shared_relations.sql"


def load_sql_statements(root: Path = _PACKAGE_DIR) -> dict[str, str]:
    """Return the reference queries keyed by job name, each prefixed with the shared relation definitions."""
    shared_sql = _SHARED_RELATIONS_PATH.read_text(encoding="utf-8")
    return {
        path.stem: f"{shared_sql}\nSELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in sorted(root.glob("*/sql/*.sql"))
        if path != _SHARED_RELATIONS_PATH
    }
