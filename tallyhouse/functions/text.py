"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.strip() sees it: tab, LF, VT, FF, CR, the separators
# U+001C..U+001F, space, U+0085, no-break space, U+1680, U+2000..U+200A, line and
# paragraph separators, U+202F, U+205F and the ideographic space U+3000.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")
# A run of carriage returns, line feeds and tabs.
_BREAK_RUN = r"[\r\n\t]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; inner whitespace is kept.

    A plain character-set trim (no regular expression), so it costs one scan per end.
    """
    return F.trim(_col(c), F.lit(WHITESPACE))


def strip_to_null(c: Column | str) -> Column:
    """Strip whitespace and turn an empty result into NULL."""
    return F.nullif(strip_whitespace(c), F.lit(""))


def normalize_key(c: Column | str) -> Column:
    """Natural-key form of an address or code: stripped, lower-cased, NULL when blank."""
    return F.lower(strip_to_null(c))


def _quote_replacement(text: str) -> str:
    # regexp_replace treats '\' and '$' in the replacement as escapes/group references.
    return text.replace("\\", "\\\\").replace("$", "\\$")


def collapse_breaks(c: Column | str, replacement: str = " ") -> Column:
    """Replace each maximal run of CR/LF/tab with ``replacement``; then '' and 'nan' become NULL.

    Nothing is trimmed, so a lone newline becomes a single replacement character.
    """
    replaced = F.regexp_replace(_col(c), _BREAK_RUN, _quote_replacement(replacement))
    return F.when(~replaced.isin("", "nan"), replaced)


def replace_backslashes(c: Column | str, replacement: str = "") -> Column:
    """Replace every literal backslash with ``replacement`` (plain text, not a pattern)."""
    return F.replace(_col(c).cast("string"), F.lit("\\"), F.lit(replacement))


def escape_backslashes(c: Column | str) -> Column:
    """Double every backslash, so the value survives a backslash-escaped export."""
    return F.replace(_col(c).cast("string"), F.lit("\\"), F.lit("\\\\"))
