"""Sinks: Parquet folders, catalog tables and JDBC tables."""

from marquee.sinks.tables import (
    Target,
    TargetExistsError,
    load_batched,
    read_target,
    truncate_and_load,
    write_table_append,
    write_table_create,
    write_table_replace,
)

__all__ = [
    "Target",
    "TargetExistsError",
    "load_batched",
    "read_target",
    "truncate_and_load",
    "write_table_append",
    "write_table_create",
    "write_table_replace",
]
