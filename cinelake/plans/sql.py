"""Reference SQL (DuckDB dialect) stored beside the jobs it describes.

Each ``<name>.sql`` file states, over views named like the source tables, what the job of
the same name returns.  Tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
