"""Readers and writers: Parquet table folders, delimited files and stored catalog tables."""

from quarry.sources.tables import read_table
from quarry.sources.files import read_exchange, write_csv, write_exchange
from quarry.sources.stored import (
    append_rows,
    check_constraints,
    merge_latest,
    replace_table,
    reset_table,
)

__all__ = [
    "read_table",
    "read_exchange",
    "write_csv",
    "write_exchange",
    "reset_table",
    "replace_table",
    "append_rows",
    "merge_latest",
    "check_constraints",
]
