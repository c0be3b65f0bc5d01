"""Independent SQL statements of what some queries return.

Each ``<query>.sql`` file here is the final statement of a query in plain
SQL (DuckDB dialect) over the raw tables, registered as views under their
own names.  It is appended to ``_layers.sql``, which defines the silver
relations, the fact and the marts as shared CTEs.  The tests run them with
DuckDB and compare the result with the Spark job's, row for row.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package."""
    folder = resources.files(__name__)
    prefix = folder.joinpath("_layers.sql").read_text(encoding="utf-8")
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[:-4]] = prefix + entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
