"""Column expressions shared by the analyses and the ingest jobs.

All of them are native Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from urbanpulse.functions.text import (
    field, fold_spacing_and_case, is_decimal_text, is_int_text, split_fields,
)
from urbanpulse.functions.time import (
    clock_seconds, day_bounds, file_date, is_clock_time, parse_day_month_year,
    parse_dock_instant, probe_instant, wrapped_delay_s,
)
from urbanpulse.functions.numbers import flag

__all__ = [
    "clock_seconds", "day_bounds", "field", "file_date", "flag",
    "fold_spacing_and_case", "is_clock_time", "is_decimal_text", "is_int_text",
    "parse_day_month_year", "parse_dock_instant", "probe_instant", "split_fields",
    "wrapped_delay_s",
]
