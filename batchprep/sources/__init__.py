"""Readers: CSV drop folders, Parquet date folders, part files and object stores."""
from .parquet import (
    list_part_files,
    scan_date,
    scan_dates,
    scan_first_parts,
    scan_parquet,
)
from .object_store import Store, connect, object_store_options, s3_store, scan_uri
from .tables import read_table

__all__ = [
    "scan_parquet",
    "scan_date",
    "scan_dates",
    "scan_first_parts",
    "list_part_files",
    "scan_uri",
    "object_store_options",
    "Store",
    "s3_store",
    "connect",
    "read_table",
]
