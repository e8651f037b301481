"""DuckDB SQL stating what each job returns, over the input tables registered as views.

Each ``<job>.sql`` file here computes the result of the job of the same name in
``leadmend.plans.jobs``, written independently of the Spark code so the two can
be compared.  In a file, ``@name`` stands for the rows of another file's query.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def _query(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"@(\w+)", lambda used: f"({_query(used[1])})", text)


def load_reference_sql() -> dict[str, str]:
    """``{job name: SQL text}`` for every ``.sql`` file of this folder."""
    return {p.stem: _query(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
