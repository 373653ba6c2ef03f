"""Date parsing and formatting with explicit, strictly checked patterns."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.errors import ConfigError

# Input forms accepted when none are given.
DEFAULT_INPUT_PATTERNS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy")

# strftime directives and their Spark datetime pattern equivalents.
STRFTIME_TO_SPARK = {
    "%Y": "yyyy",
    "%m": "MM",
    "%d": "dd",
    "%H": "HH",
    "%M": "mm",
    "%S": "ss",
    "%f": "SSSSSS",
    "%z": "xx",
    "%%": "%",
}


def strftime_to_spark(fmt: str) -> str:
    """Translate a strftime format into a Spark pattern; unmapped directives are an error."""
    out = []
    i = 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "%":
            directive = fmt[i:i + 2]
            if directive not in STRFTIME_TO_SPARK:
                raise ConfigError(f"unsupported strftime directive {directive!r} in {fmt!r}")
            out.append(STRFTIME_TO_SPARK[directive])
            i += 2
            continue
        if ch.isalpha():
            out.append(f"'{ch}'")
        elif ch == "'":
            out.append("''")
        else:
            out.append(ch)
        i += 1
    return "".join(out)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Numeric pattern letters and the digit runs they stand for, for shape pre-checks.
_SHAPE = {"yyyy": r"[0-9]{4}", "MM": r"[0-9]{2}", "dd": r"[0-9]{2}", "HH": r"[0-9]{2}",
          "mm": r"[0-9]{2}", "ss": r"[0-9]{2}", "SSSSSS": r"[0-9]{6}", "SSS": r"[0-9]{3}"}


def pattern_shape(pattern: str) -> str | None:
    """A regular expression matching text of the pattern's exact shape, or None when the
    pattern has letters without a fixed width."""
    out, i = ["^"], 0
    while i < len(pattern):
        for token, rx in _SHAPE.items():
            if pattern.startswith(token, i):
                out.append(rx)
                i += len(token)
                break
        else:
            ch = pattern[i]
            if ch.isalpha():
                return None
            out.append(re.escape(ch))
            i += 1
    return "".join(out) + "$"


def parse_date_text(c: Column | str, patterns: Sequence[str] = DEFAULT_INPUT_PATTERNS) -> tuple[Column, Column]:
    """Parse text with the first matching pattern. Returns ``(timestamp, bad)``.

    Parsing is strict: the whole text must match and the date must exist (2025-02-30 is
    bad). NULL and '' give NULL and are not bad. Timestamp input is passed through.
    Fixed-width patterns are only tried on text of their shape, so a value is parsed
    once instead of failing through every other pattern.
    """
    text = _col(c).cast("string")
    blank = text.isNull() | (text == "")
    attempts = []
    for p in patterns:
        shape = pattern_shape(p)
        attempt = F.try_to_timestamp(text, F.lit(p))
        attempts.append(F.when(text.rlike(shape), attempt) if shape else attempt)
    parsed = F.coalesce(*attempts)
    value = F.when(~blank, parsed)
    bad = ~blank & parsed.isNull()
    return value, F.coalesce(bad, F.lit(False))


def format_date_text(c: Column | str, output_format: str = "%Y-%m-%d",
                     patterns: Sequence[str] = DEFAULT_INPUT_PATTERNS) -> tuple[Column, Column]:
    """Parse with ``patterns`` and format with the strftime ``output_format``; ``(text, bad)``."""
    parsed, bad = parse_date_text(c, patterns)
    return F.date_format(parsed, strftime_to_spark(output_format)), bad


def shift_days(c: Column | str, days: int | Column) -> Column:
    """Shift a timestamp (keeping its time of day) or a date by a signed number of days."""
    n = days if isinstance(days, Column) else F.lit(int(days))
    return _col(c) + F.make_dt_interval(days=n)
