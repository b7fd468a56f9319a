"""Reference implementations of the jobs in DuckDB SQL, used to validate the Spark results.

Each statement is stored as `<name>.sql` next to its job. It reads the input tables through views of the same
names, and may use the definitions in `decoded_tables.sql`, which `load_statement` prepends.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_PLANS_DIR = Path(__file__).parent


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(_PLANS_DIR.glob("*/*.sql"))}


def names() -> list[str]:
    return list(_files())


def load_statement(name: str) -> str:
    """Load the named SQL statement with the shared definitions prepended."""
    return add_shared_definitions(_files()[name].read_text(encoding="utf-8"))


def add_shared_definitions(query: str) -> str:
    """Prepend the shared definitions to a query."""
    definitions = (_PLANS_DIR / "decoded_tables.sql").read_text(encoding="utf-8")
    return f"{definitions}\nSELECT * FROM (\n{query}\n)"
