"""Expected results of the default jobs, stated in SQL and used to test them.

Each ``<subpackage>/sql/<query>.sql`` file states in plain (DuckDB-dialect) SQL what the job of
the same name returns, over views named ``actions``, ``users``, ``products`` and
``comments``. Where the Spark operator is a rewrite (cleaning by anti join,
newcomer flags by first-seen date, gaps by one conditional aggregate), the SQL
keeps the literal set or join form, so that comparing the two tests the rewrite.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(__file__)
SQL_DIRS = [os.path.join(HERE, sub, "sql") for sub in ("operators", "streaming", "plans", "sources")]
FRAGMENT = os.path.join(HERE, "operators", "sql", "_feature_events.sql")


def _path(name: str) -> str | None:
    for d in SQL_DIRS:
        p = os.path.join(d, f"{name}.sql")
        if os.path.exists(p):
            return p
    return None


def expected_sql(name: str) -> str | None:
    path = _path(name)
    if path is None:
        return None
    with open(path, encoding="utf-8") as f:
        text = f.read()
    with open(FRAGMENT, encoding="utf-8") as f:
        events = f.read().strip()
    return text.replace("{feature_events}", events)


def expected_names() -> list[str]:
    names = []
    for d in SQL_DIRS:
        if os.path.isdir(d):
            names += [f[:-4] for f in os.listdir(d) if f.endswith(".sql") and not f.startswith("_")]
    return sorted(names)
