"""Readers and writers: raw tables with declared schemas, stage tables, CSV export."""

from matchup.sources.raw import RAW_SCHEMAS, RawTables, read_raw, read_raw_csv
from matchup.sources.stage import (
    export_single_csv,
    overwrite_partitions,
    read_stage,
    write_stage,
)

__all__ = [
    "RAW_SCHEMAS",
    "RawTables",
    "read_raw",
    "read_raw_csv",
    "read_stage",
    "write_stage",
    "overwrite_partitions",
    "export_single_csv",
]
