"""DuckDB SQL stating what some jobs return, used to cross-check them.

Each ``sql/<job>.sql`` file is a query over the raw input tables
(registered as views under their table names) written independently of the
Spark code: brute-force joins and plain aggregates instead of grid indexes
and array folds.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    out = {}
    for f in resources.files("geoloom.plans").joinpath("sql").iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
