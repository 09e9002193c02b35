"""Reference implementations of selected jobs in plain DuckDB SQL.

The queries read views named after the input tables. Tests compare each job with its query.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load a job's SQL, expanding each `{{other}}` placeholder into that job's query."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"({load_statement(match[1])})", sql)
