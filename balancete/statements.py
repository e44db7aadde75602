"""Load the `.sql` files next to the jobs, which are independent DuckDB reference implementations.

They cross-check job results in the tests and serve as a short specification for readers. A file
that starts with `-- uses: a, b` can select from the statements `a` and `b`.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_statement_files(*folders: Path) -> dict[str, Path]:
    """Return the `.sql` files in the package and any extra `folders`, keyed by statement name."""
    return {
        path.stem: path
        for folder in (PACKAGE_DIR, *folders)
        for path in folder.rglob("*.sql")
    }


def load_statement(name: str, *folders: Path) -> str:
    """Build a self-contained query over the input tables, with dependencies inlined as CTEs."""
    files = find_statement_files(*folders)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for directive in _USES_DIRECTIVE.findall(sql):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
