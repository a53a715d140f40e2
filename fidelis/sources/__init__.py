"""Sources and sinks: parquet tables, the CSV exports and committed tables."""

from fidelis.sources.csv_export import read_members_csv, read_receipts_csv
from fidelis.sources.tables import (
    LoyaltyTables,
    load_tables,
    read_committed,
    write_committed,
)

__all__ = [
    "LoyaltyTables",
    "load_tables",
    "read_committed",
    "read_members_csv",
    "read_receipts_csv",
    "write_committed",
]
