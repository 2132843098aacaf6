"""Column-level helpers built only from ``pyspark.sql.functions``."""

from revspan.functions.text import strip_spaces, blank_to_null, placeholder_id, UNICODE_SPACES
from revspan.functions.parse import (
    parse_date, parse_timestamp, parse_amount,
    is_valid_date, is_valid_timestamp, is_valid_amount,
)
from revspan.functions.calendar import month_floor, shift_months, month_parts, months_between_whole

__all__ = [
    "strip_spaces", "blank_to_null", "placeholder_id", "UNICODE_SPACES",
    "parse_date", "parse_timestamp", "parse_amount",
    "is_valid_date", "is_valid_timestamp", "is_valid_amount",
    "month_floor", "shift_months", "month_parts", "months_between_whole",
]
