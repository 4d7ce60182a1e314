"""DuckDB reference queries that define the plans' expected results independently of Spark.

`sql/<plan>.sql` holds one statement. A `-- uses: a, b` directive makes the statements in
`sql/shared/a.sql` and `sql/shared/b.sql` available to it as CTEs with those names.
"""

import re
from pathlib import Path

_FOLDER = Path(__file__).with_name("sql")


def _resolve_sql_dependencies(statement: str) -> dict[str, str]:
    """Return the shared statements that `statement` transitively uses, in dependency order."""
    dependencies = {}
    for names in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
        for name in names.split(", "):
            shared_sql = (_FOLDER / "shared" / f"{name}.sql").read_text(
                encoding="utf-8"
            )
            dependencies |= _resolve_sql_dependencies(shared_sql) | {name: shared_sql}
    return dependencies


def inline_shared_sql(statement: str) -> str:
    """Return `statement` with its shared dependencies inlined as CTEs."""
    ctes = [
        f"{name} AS (\n{sql})"
        for name, sql in _resolve_sql_dependencies(statement).items()
    ]
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"


def load_expected_sql() -> dict[str, str]:
    """Load the available reference queries with dependencies inlined, keyed by plan name."""
    files = sorted(_FOLDER.glob("*.sql"))
    return {
        file.stem: inline_shared_sql(file.read_text(encoding="utf-8")) for file in files
    }
