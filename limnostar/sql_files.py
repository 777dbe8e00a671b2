"""Load the ``.sql`` files that hold DuckDB reference implementations of the jobs.

Each file is stored next to its job, and the tests compare the two. A ``$name`` placeholder
expands to the contents of ``<name>.sql`` as a subquery.
"""

from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


class _SubqueryResolver(dict):
    def __missing__(self, name: str) -> str:
        return f"(\n{duckdb_sql(name)})"


def duckdb_sql(name: str) -> str:
    """Return the query in ``<name>.sql``, with subquery placeholders expanded recursively."""
    path = next(_PACKAGE_DIR.rglob(f"{name}.sql"), None)
    if path is None:
        raise FileNotFoundError(f"no {name}.sql under {_PACKAGE_DIR}")
    return Template(path.read_text(encoding="utf-8")).substitute(_SubqueryResolver())
