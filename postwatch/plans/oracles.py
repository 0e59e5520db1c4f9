"""DuckDB reference SQL for the jobs whose result plain SQL can state.

Each ``<name>.sql`` beside this module computes what the job of that name
returns, over views named after the tables.  Timestamps are returned as
UTC wall-clock ``TIMESTAMP`` values.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for f in sorted(resources.files("postwatch.plans").iterdir()):
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
