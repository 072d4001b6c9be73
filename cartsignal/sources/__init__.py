"""Readers and writers: typed tables, raw CSV logs, and the windowed feature store."""

from cartsignal.sources.tables import (
    ACTIONS_SCHEMA,
    COMMENTS_SCHEMA,
    PRODUCTS_SCHEMA,
    USERS_SCHEMA,
    Tables,
    load_tables,
    valid_actions,
)

__all__ = [
    "ACTIONS_SCHEMA",
    "COMMENTS_SCHEMA",
    "PRODUCTS_SCHEMA",
    "USERS_SCHEMA",
    "Tables",
    "load_tables",
    "valid_actions",
]
