"""Load the DuckDB reference queries used to validate Spark results.

Each ``.sql`` file contains one query and declares its dependencies on other files with a ``-- uses: a, b`` line.
"""

import re
from pathlib import Path

PACKAGE_FOLDER = Path(__file__).parent
PLANS_FOLDER = PACKAGE_FOLDER / "plans"

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _read_sql_files(folder: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(folder.rglob("*.sql"))
    }


def _resolve_dependencies(name: str, queries: dict[str, str]) -> list[str]:
    deps = [
        dep for line in _USES_PATTERN.findall(queries[name]) for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(cte for dep in deps for cte in _resolve_dependencies(dep, queries)),
                name,
            ]
        )
    )


def load_statements(folder: Path) -> dict[str, str]:
    """Map the stem of each ``.sql`` file under ``folder`` to a standalone statement with its dependencies as CTEs."""
    target_queries = _read_sql_files(folder)
    queries = _read_sql_files(PACKAGE_FOLDER) | target_queries
    statements = {}
    for name in target_queries:
        ctes = ",\n".join(
            f"{cte} as materialized (\n{queries[cte]})"
            for cte in _resolve_dependencies(name, queries)
        )
        statements[name] = f"with {ctes}\nselect * from {name}"
    return statements
