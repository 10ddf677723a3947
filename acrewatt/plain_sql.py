"""Brute-force DuckDB reference SQL that defines each query's expected result. Not intended to scale.

Each statement is stored in a `.sql` file next to the query's code. It reads the tables of a data folder
as views of the same name, and declares dependencies on other statements in its `-- uses:` line.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_statement_files(*extra_dirs: Path) -> dict[str, Path]:
    """Map statement names to the `.sql` files in this package and in `extra_dirs`."""
    return {
        path.stem: path
        for directory in (_PACKAGE_DIR, *extra_dirs)
        for path in sorted(directory.rglob("*.sql"))
    }


def load_statement(name: str, *extra_dirs: Path) -> str:
    """Load the named statement as a self-contained query, with its transitive dependencies as CTEs."""
    paths = find_statement_files(*extra_dirs)
    statements: dict[str, str] = {}

    def add_with_dependencies(statement_name: str) -> None:
        if statement_name not in statements:
            sql = paths[statement_name].read_text(encoding="utf-8")
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_with_dependencies(dependency)
            statements[statement_name] = sql

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
