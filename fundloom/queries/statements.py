"""DuckDB reference SQL in ``sql/``, which defines expected query results independently of the Spark implementation."""

import re
from importlib import resources


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in (resources.files(__package__) / "sql").iterdir()
    )


def get_statement_sql(name: str) -> str:
    """Return the SQL for a named statement, ready to run against views of the raw extracts."""
    return prepend_dependency_ctes(f"SELECT * FROM {name}")


def prepend_dependency_ctes(sql: str) -> str:
    """Prepend a CTE for each named statement that ``sql`` depends on, directly or transitively."""
    statement_names = set(list_statement_names())
    ctes = {}

    def collect_dependencies(query: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query):
            if name in statement_names and name not in ctes:
                body = (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
                    encoding="utf-8"
                )
                collect_dependencies(body)
                ctes[name] = f"{name} AS MATERIALIZED (\n{body})"

    collect_dependencies(sql)
    return (
        "WITH "
        + ",\n".join([*ctes.values(), f"result AS (\n{sql}\n)"])
        + "\nSELECT * FROM result"
    )
