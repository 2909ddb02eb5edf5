"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file beside the job modules computes the job's result over
the tables registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def sql_dir() -> str:
    """Folder holding the DuckDB SQL files of the jobs."""
    return os.path.join(_HERE, "sql")


def load_all() -> dict[str, str]:
    """DuckDB SQL of every job that has one, by job name."""
    d = sql_dir()
    out = {}
    if os.path.isdir(d):
        for f in sorted(os.listdir(d)):
            if f.endswith(".sql"):
                with open(os.path.join(d, f), encoding="utf-8") as fh:
                    out[f[:-4]] = fh.read()
    return out
