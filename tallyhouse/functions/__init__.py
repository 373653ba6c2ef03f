"""Column expressions used by the cleaning steps and reports.

All of them are built from Spark's own SQL functions, so they run inside whole-stage
code generation on the executors; none is a Python UDF.
"""

from tallyhouse.functions.dates import format_date_text, parse_date_text, shift_days, strftime_to_spark
from tallyhouse.functions.json_text import is_valid_json, to_json_text
from tallyhouse.functions.numbers import parse_float_strict, parse_int_strict
from tallyhouse.functions.text import (
    collapse_breaks,
    escape_backslashes,
    normalize_key,
    replace_backslashes,
    strip_to_null,
    strip_whitespace,
)

__all__ = [
    "collapse_breaks",
    "escape_backslashes",
    "format_date_text",
    "is_valid_json",
    "normalize_key",
    "parse_date_text",
    "parse_float_strict",
    "parse_int_strict",
    "replace_backslashes",
    "shift_days",
    "strftime_to_spark",
    "strip_to_null",
    "strip_whitespace",
    "to_json_text",
]
