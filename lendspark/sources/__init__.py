"""Readers for typed extracts, text feeds, JDBC tables and published tables."""

from lendspark.sources.tables import (
    MALFORMED, TABLE_SCHEMAS, MissingColumnsError, field_count, files_identity, missing_columns, read_csv_feed, read_jdbc,
    read_parquet_feed, read_table, table_path,
)

__all__ = ["MALFORMED", "TABLE_SCHEMAS", "MissingColumnsError", "field_count", "files_identity", "missing_columns",
           "read_csv_feed", "read_jdbc", "read_parquet_feed", "read_table", "table_path"]
