"""Readers of raw inputs and writers of stored tables, views and the catalog."""

from statline.sources.catalog import (
    create_namespace,
    drop_table,
    external_table,
    replace_view,
    store_table,
    write_parquet,
)
from statline.sources.raw import csv_scan, raw_table, read_raw

__all__ = [
    "create_namespace", "csv_scan", "drop_table", "external_table", "raw_table",
    "read_raw", "replace_view", "store_table", "write_parquet",
]
