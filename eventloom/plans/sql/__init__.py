"""DuckDB statements stating what queries return, one ``<query>.sql`` each.

They run over the same Parquet tables registered as views under their names
and serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """The DuckDB statement of each query that has one, by query name."""
    folder = resources.files(__package__)
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
