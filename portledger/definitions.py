"""Reference implementations of the queries, written in plain DuckDB SQL over the snapshot tables.

The statements are stored in each package's `sql` folder. They define the expected results without regard to
scalability, and the tests compare the Spark jobs against them. A `$name` placeholder expands to the statement
with that name, as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_PATHS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql(name: str) -> str:
    """Load the named SQL statement, recursively expanding `$name` placeholders."""
    template = SQL_PATHS[name].read_text(encoding="utf-8")
    return re.sub(r"\$(\w+)", lambda match: f"(\n{load_sql(match[1])})", template)
