"""Declared schemas and readers for the raw rating tables."""

from ratecraft.sources.schema import FEED_SCHEMA, RAW_RATINGS_SCHEMA
from ratecraft.sources.readers import (
    SchemaMismatch,
    check_parquet_files,
    files_stamp,
    load_ratings,
    read_feed,
    read_raw_ratings,
    table_path,
)

__all__ = [
    "FEED_SCHEMA",
    "RAW_RATINGS_SCHEMA",
    "SchemaMismatch",
    "check_parquet_files",
    "files_stamp",
    "load_ratings",
    "read_feed",
    "read_raw_ratings",
    "table_path",
]
