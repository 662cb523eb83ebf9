"""Straightforward DuckDB SQL reference implementations of the queries, used in tests.

`NAME.sql` defines query NAME over the input tables. It may select from other queries and
from the shared steps in `steps/`; a file `NAME.STEP.sql` overrides that step for this query.
"""

import re
from pathlib import Path


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Build a self-contained SQL statement for each query in this folder and `extra_folders`."""
    folders = [Path(__file__).parent, *extra_folders]
    queries = _read(*folders)
    shared_steps = _read(*(folder / "steps" for folder in folders))
    return {
        name: _build_statement(name, shared_steps | queries)
        for name in queries
        if "." not in name
    }


def _read(*folders: Path) -> dict[str, str]:
    paths = (path for folder in folders for path in sorted(folder.glob("*.sql")))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _build_statement(query_name: str, sql_by_name: dict[str, str]) -> str:
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        sql = sql_by_name.get(f"{query_name}.{name}", sql_by_name[name])
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in sql_by_name and dependency not in ctes:
                add_cte(dependency)
        ctes[name] = f"{name} AS MATERIALIZED (\n{sql})"

    add_cte(query_name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {query_name}"
