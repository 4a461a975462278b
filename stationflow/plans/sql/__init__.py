"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

They favour readability over scalability: dense joins, no sparse series, no Python. Each file
may select from the raw tables and from other files by name.
"""

import re
from importlib.resources import files


def list_statements() -> set[str]:
    return {
        item.name[:-4]
        for item in files(__name__).iterdir()
        if item.name.endswith(".sql")
    }


def read_statement(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def resolve_dependencies(sql: str) -> list[str]:
    """Return the names of the statements ``sql`` transitively depends on, in topological order."""
    dependencies = []
    for name in sorted(
        list_statements().intersection(re.findall(r"(?:FROM|JOIN) (\w+)", sql))
    ):
        dependencies += [*resolve_dependencies(read_statement(name)), name]
    return list(dict.fromkeys(dependencies))


def inline_dependencies(sql: str) -> str:
    """Inline the dependencies of ``sql`` as CTEs, so the query reads only the raw tables."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{read_statement(name)})"
        for name in resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
