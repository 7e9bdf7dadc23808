"""Load the reference SQL statements stored alongside the jobs.

Each statement reimplements a job in DuckDB SQL, over views named after the raw tables, so that the job's
output can be validated against it. A `-- uses: a, b` directive includes other statements as named CTEs.
"""

import re
from pathlib import Path

PACKAGE_FOLDER = Path(__file__).parent
USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str, *extra_dirs: Path) -> str:
    """Load `<name>.sql` as a single query with its dependencies prepended as CTEs."""
    sql_files = {
        path.stem: path
        for directory in (PACKAGE_FOLDER, *extra_dirs)
        for path in directory.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for directive in USES_DIRECTIVE_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
