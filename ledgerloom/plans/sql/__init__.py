"""Reference implementations of the queries in DuckDB SQL, used by tests to verify the Spark plans.

They favour clarity and correctness over performance. Each file is named for what it computes and
may reference the input tables and the other files by name.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_sql_definitions() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }


def has_statement(name: str) -> bool:
    return name in _load_sql_definitions()


def statement(name: str) -> str:
    """Build the named query with its dependencies as CTEs, ready to run on the input tables."""
    definitions = _load_sql_definitions()
    cte_names: list[str] = []

    def visit(current: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions[current]):
            if dependency in definitions and dependency not in cte_names:
                visit(dependency)
        cte_names.append(current)

    visit(name)
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{definitions[cte]}\n)" for cte in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
