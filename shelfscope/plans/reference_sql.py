"""Reference SQL of the queries, one ``.sql`` file per query beside the job code.

The files are written for DuckDB over the retail tables registered as views under their names. They
restate what each query returns independently of the Spark code, and the tests compare the two.
Queries whose result has no exact statement (approximate or streaming ones) have no file.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
# A query may build on another one: ``{{price_decisions}}`` stands for that query's SQL.
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")
# Files whose name starts with "_" are shared building blocks, not queries.


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in the folder, with includes expanded."""
    raw = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

    def expand(text: str) -> str:
        return _INCLUDE.sub(lambda m: "\n" + expand(raw[m.group(1)]) + "\n", text)

    return {name: expand(text) for name, text in raw.items() if not name.startswith("_")}
