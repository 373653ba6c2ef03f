"""Strict text-to-number parsing that flags instead of guessing.

Both parsers return a pair ``(value, bad)``: ``value`` is NULL for missing input and for
bad input, ``bad`` is true only for text that is present but not acceptable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import strip_whitespace

# Decimal number text: sign, integer digits, optional fraction, optional exponent.
_DECIMAL_TEXT = r"^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$"
# The same grammar as a plain guard for floating point text.
_FLOAT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Plain integer text (at most 18 digits, so it always fits a long).
_PLAIN_INTEGER = r"^[+-]?[0-9]{1,18}$"
# NaN in any letter case, optionally signed.
_NAN_TEXT = r"(?i)^[+-]?nan$"

_INTEGRAL_TYPES = {"long": "bigint", "bigint": "bigint", "int": "int", "integer": "int",
                   "short": "smallint", "smallint": "smallint"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int_strict(c: Column | str, target: str = "long") -> tuple[Column, Column]:
    """Parse text as an exact integer of type ``target``.

    Accepts '7', ' 7 ', '7.0', '7.000', '2.1534567e7', '-1e3'. Integrality is decided on
    the digits themselves (never through floating point), so '9007199254740993' stays
    exact and '1.0000000000000000001' is rejected. NULL and blank text give NULL.
    Non-numeric, fractional or out-of-range text gives NULL with ``bad`` true.
    """
    sql_type = _INTEGRAL_TYPES[target]
    source = _col(c)
    text = strip_whitespace(source.cast("string"))
    blank = text.isNull() | (text == "")
    int_part = F.regexp_extract(text, _DECIMAL_TEXT, 2)
    frac_part = F.regexp_extract(text, _DECIMAL_TEXT, 3)
    exp_text = F.regexp_extract(text, _DECIMAL_TEXT, 4)
    well_formed = text.rlike(_DECIMAL_TEXT) & ((F.length(int_part) + F.length(frac_part)) > 0)
    exponent = F.when(exp_text == "", F.lit(0)).otherwise(exp_text.try_cast("int"))
    digits = F.concat(int_part, frac_part)
    significant = F.regexp_replace(digits, "0+$", "")
    trailing_zeros = F.length(digits) - F.length(significant)
    nonzero = significant.rlike("[1-9]")
    # Number of decimal places still needed once trailing zeros are dropped.
    effective_scale = F.length(frac_part) - exponent - trailing_zeros
    integral = exponent.isNotNull() & (~nonzero | (effective_scale <= 0))
    exact = text.try_cast("decimal(38,18)")
    general = F.when(well_formed & integral, exact.try_cast(sql_type))
    # Fast path for the common spelling: plain digits cast directly (one cheap match).
    value = F.when(text.rlike(_PLAIN_INTEGER), text.try_cast(sql_type)).otherwise(general)
    bad = ~blank & value.isNull()
    return F.when(~blank, value), F.coalesce(bad, F.lit(False))


def parse_float_strict(c: Column | str) -> tuple[Column, Column]:
    """Parse text as a double.

    Blank, whitespace-only and any spelling of NaN give NULL and are not bad. Only
    sign/digits/point/exponent text is numeric: '1.5d', '1.5f', '0x1p3', 'inf' are bad.
    Double input is passed through with NaN mapped to NULL.
    """
    source = _col(c)
    text = strip_whitespace(source.cast("string"))
    missing = text.isNull() | (text == "") | text.rlike(_NAN_TEXT)
    numeric = text.rlike(_FLOAT_TEXT)
    value = F.when(~missing & numeric, text.try_cast("double"))
    bad = ~missing & ~numeric
    return value, F.coalesce(bad, F.lit(False))
