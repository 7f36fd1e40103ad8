"""Reading the raw extracts: layouts, catalog and column checks."""

from leasehold.sources.catalog import (
    DATED_FOLDER_FILES, FIXED_PREFIX_FILES, KEY_COLUMN, SOURCE_COLUMNS, SOURCES, source_schema,
)
from leasehold.sources.readers import (
    MissingColumnError, conform, dated_folder, read_parquet_table, resolve_columns, scan_csv,
    scan_dated_folder, scan_fixed_prefix,
)
from leasehold.sources.tables import Tables

__all__ = [
    "DATED_FOLDER_FILES", "FIXED_PREFIX_FILES", "KEY_COLUMN", "MissingColumnError", "SOURCES",
    "SOURCE_COLUMNS", "Tables", "conform", "dated_folder", "read_parquet_table", "resolve_columns",
    "scan_csv", "scan_dated_folder", "scan_fixed_prefix", "source_schema",
]
