"""Sources and sinks: raw feed scans and checks, landing, and the versioned table store."""

from watchfloor.sources.raw import (
    RawContractError,
    RawSchemaError,
    landed_rows,
    lookup_raw,
    raw_violations,
    read_deliveries,
    read_feeds,
    read_raw,
    table_path,
)
from watchfloor.sources.store import NoPublishedVersion, VersionedStore

__all__ = [
    "NoPublishedVersion",
    "RawContractError",
    "RawSchemaError",
    "VersionedStore",
    "landed_rows",
    "lookup_raw",
    "raw_violations",
    "read_deliveries",
    "read_feeds",
    "read_raw",
    "table_path",
]
