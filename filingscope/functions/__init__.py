"""Column functions: text parsing and formatting, all built-in Spark expressions."""
from filingscope.functions.parsing import (
    clean_text,
    date_time_text,
    fixed_width,
    is_clock_time,
    null_if_token,
    parse_date,
    parse_int,
    parse_timestamp,
    profile_url,
    whole_time,
)

__all__ = [
    "clean_text", "date_time_text", "fixed_width",
    "is_clock_time", "null_if_token", "parse_date", "parse_int", "parse_timestamp",
     "profile_url", "whole_time",
]
