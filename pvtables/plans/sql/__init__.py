"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file reads the tables as views named like them (``ae_records``,
``arms``, ``ae_csv_lines``) and computes one job's result by the plainest
route, so tests can compare the Spark job with it.  The pooling, rounding
and cell rules are spelled out again in every file on purpose: the SQL is an
independent statement of the rules, not a copy of the Spark code.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.dirname(__file__)


def load_sql(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def available() -> list[str]:
    """Names of the reference SQL files."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
