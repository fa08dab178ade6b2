"""Reference SQL for the reports, as an independent statement of what each returns.

Each `<query>.sql` file beside this module is a DuckDB query over the raw
tables (registered as views under their table names), built on the shared
conform steps of `base.sql`.  Tests compare the Spark plans with them.
"""

from __future__ import annotations

import os

_HERE = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    """Query name -> full SQL text (shared conform CTEs followed by the query body)."""
    base_path = os.path.join(_HERE, "base.sql")
    if not os.path.exists(base_path):
        return {}
    with open(base_path) as f:
        base = f.read().strip().rstrip(",")
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if not name.endswith(".sql") or name == "base.sql":
            continue
        with open(os.path.join(_HERE, name)) as f:
            body = f.read().strip()
        joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
        out[name[:-4]] = base + joiner + body
    return out
