"""Generic DataFrame operators that know nothing about loans."""

from lendspark.operators.calendar import (
    build_calendar, extend_calendar, in_calendar, insert_missing, keep_dated, lookup_date_key,
)
from lendspark.operators.checks import check_foreign_key, check_unique, count_column_violations, require_keys
from lendspark.operators.dedup import latest_per_key, newest_first

__all__ = ["build_calendar", "check_foreign_key", "count_column_violations",
           "check_unique", "extend_calendar", "in_calendar", "insert_missing", "keep_dated",
           "latest_per_key", "lookup_date_key", "newest_first", "require_keys"
           ]
