"""Snapshot sources and sinks."""

from snapshift.sources.schemas import OPTIONAL_SCHEMAS, REGISTRY_COLUMNS, SNAPSHOT_SCHEMAS
from snapshift.sources.filestore import attach_store_content, read_file_store
from snapshift.sources.snapshot import (
    Snapshot,
    current_version,
    publish,
    read_table,
    replace_version,
    table_path,
    write_snapshot,
)

__all__ = [
    "OPTIONAL_SCHEMAS",
    "REGISTRY_COLUMNS",
    "SNAPSHOT_SCHEMAS",
    "Snapshot",
    "attach_store_content",
    "current_version",
    "publish",
    "read_file_store",
    "read_table",
    "replace_version",
    "table_path",
    "write_snapshot",
]
