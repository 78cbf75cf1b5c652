"""DuckDB SQL reference implementations of the queries, used by tests to cross-check results.

Each package stores these statements in its `sql` folder. They are written for clarity rather than
scale. A statement can select from other statements by file name, and declares those dependencies
on a line starting with `-- uses:`.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_sql_files(*extra_roots: Path) -> dict[str, Path]:
    """Return the SQL files in the library and in packages under `extra_roots`, keyed by name."""
    roots = (_PACKAGE, *extra_roots)
    return {
        path.stem: path for root in roots for path in sorted(root.glob("*/sql/*.sql"))
    }


def build_sql_statement(name: str, *extra_roots: Path) -> str:
    """Build a self-contained query over the extract's tables, with its dependencies as CTEs."""
    files = find_sql_files(*extra_roots)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = files[cte_name].read_text(encoding="utf-8")
            for dep in (
                dep for line in _USES_PATTERN.findall(sql) for dep in line.split(", ")
            ):
                add_cte(dep)
            ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
