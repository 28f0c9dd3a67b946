"""DuckDB statements of what the named jobs compute, used to check them.

Each ``<job>.sql`` file beside this module states one job's result in SQL
over the tables as views named after them.
"""

from __future__ import annotations

import pathlib

SQL_DIR = pathlib.Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every job that has one."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
