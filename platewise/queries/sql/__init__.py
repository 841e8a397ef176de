"""Reference implementations of the queries in DuckDB SQL, used as test oracles.

They follow the query definitions literally and are not optimized. In a SQL file, `$name` expands
to the contents of `name.sql` as a subquery.
"""

from importlib.resources import files
from string import Template


def names() -> list[str]:
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def get_statement(name: str) -> str:
    """Return the SQL for `name` with subqueries inlined. It reads views named after the tables."""
    template = Template(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    subqueries = {ref: f"({get_statement(ref)})" for ref in template.get_identifiers()}
    return template.substitute(subqueries)
