"""DuckDB SQL stating what some jobs return, used to test them.

Each `sql/<name>.sql` holds the final SELECT of one job; `sql/common.sql` holds
the shared steps as common table expressions. A job that needs them over other
rows too repeats them where it says {common}. The SQL reads views named after the
landed tables.
"""

from __future__ import annotations

import os

_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql") and f != "common.sql")


def reference_sql(name: str) -> str:
    """One DuckDB statement computing job `name`'s rows."""
    with open(os.path.join(_DIR, "common.sql"), encoding="utf-8") as f:
        common = "\n".join(ln for ln in f.read().splitlines() if not ln.startswith("--"))
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as f:
        tail = f.read()
    return f"WITH {common}\n{tail.replace('{common}', common)}"
