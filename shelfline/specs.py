"""DuckDB reference queries for validating job output on small datasets.

Each package stores its queries in ``sql/<name>.sql``. A query can select from other queries by
declaring them as dependencies in a ``-- uses:`` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    all_deps = [cte for dep in direct_deps for cte in _resolve_dependencies(dep)]
    return list(dict.fromkeys([*all_deps, name]))


def has_spec(name: str) -> bool:
    return name in _load_statements()


def spec_sql(name: str) -> str:
    """Build a self-contained query for ``name`` over the raw tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
