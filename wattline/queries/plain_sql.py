"""Reference DuckDB SQL for the built-in queries, written against the input tables."""

import re
from importlib.resources import files

_SQL_DIR = files("wattline.queries") / "sql"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    filenames = [entry.name for entry in _SQL_DIR.iterdir()]
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def load_query_sql(name: str) -> str:
    """Load a query's SQL, replacing each `{{part}}` with its subquery from `sql/parts`."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_query_sql(f'parts/{match[1]}')})",
        template,
    )
