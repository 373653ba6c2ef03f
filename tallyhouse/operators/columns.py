"""Column-level cleaning operators over whole DataFrames.

Each operator takes a list of columns; an empty list returns the input unchanged and a
column that does not exist raises ``ConfigError`` (a ``KeyError``-like configuration
mistake). All of them are narrow projections: no shuffle, no Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.errors import ConfigError
from tallyhouse.functions import (
    collapse_breaks,
    escape_backslashes,
    format_date_text,
    replace_backslashes,
    strip_to_null,
    to_json_text,
)


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``ConfigError`` naming the first column (case-sensitive) that ``df`` lacks."""
    present = set(df.columns)
    for name in columns:
        if name not in present:
            raise ConfigError(f"Column '{name}' not found.")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns all at once (a swap {a: b, b: a} works), case-sensitively.

    An unknown source name and a result with two equal names are errors.
    """
    if not mapping:
        return df
    require_columns(df, list(mapping))
    new_names = [mapping.get(c, c) for c in df.columns]
    if len(set(new_names)) != len(new_names):
        raise ConfigError(f"renaming would create duplicate column names: {new_names}")
    return df.toDF(*new_names)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; two names that collide after lower-casing are an error."""
    new_names = [c.lower() for c in df.columns]
    if len(set(new_names)) != len(new_names):
        seen: dict[str, str] = {}
        for old, new in zip(df.columns, new_names):
            if new in seen:
                raise ConfigError(f"columns '{seen[new]}' and '{old}' both become '{new}'")
            seen[new] = old
    if new_names == df.columns:
        return df
    return df.toDF(*new_names)


def _string_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    types = dict(df.dtypes)
    return [c for c in columns if types[c] == "string"]


def strip_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim Unicode whitespace at both ends; empty results become NULL. Non-text columns are skipped."""
    if not columns:
        return df
    require_columns(df, columns)
    targets = _string_columns(df, columns)
    return df.withColumns({c: strip_to_null(c) for c in targets}) if targets else df


def replace_backslash(df: DataFrame, columns: Sequence[str], replace_with: str = "") -> DataFrame:
    """Replace each literal backslash with ``replace_with``; NULL stays NULL."""
    if not columns:
        return df
    require_columns(df, columns)
    return df.withColumns({c: replace_backslashes(c, replace_with) for c in columns})


def escape_backslash(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Double each backslash; NULL stays NULL. Not idempotent by design."""
    if not columns:
        return df
    require_columns(df, columns)
    return df.withColumns({c: escape_backslashes(c) for c in columns})


def sanitize_text(df: DataFrame, columns: Sequence[str], replace_with: str = " ") -> DataFrame:
    """Collapse CR/LF/tab runs to ``replace_with``; exactly '' or 'nan' become NULL."""
    if not columns:
        return df
    require_columns(df, columns)
    return df.withColumns({c: collapse_breaks(F.col(c).cast("string"), replace_with) for c in columns})


def format_dates(df: DataFrame, formats: Mapping[str, str], bad_suffix: str | None = None) -> DataFrame:
    """Reformat date text columns to the given strftime formats.

    With ``bad_suffix`` set, a boolean ``<column><suffix>`` flags values that did not
    parse; otherwise such values simply become NULL.
    """
    if not formats:
        return df
    require_columns(df, list(formats))
    out = {}
    for c, fmt in formats.items():
        text, bad = format_date_text(c, fmt)
        out[c] = text
        if bad_suffix:
            out[c + bad_suffix] = bad
    return df.withColumns(out)


def serialize_json(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Serialize struct/map/array/variant columns to JSON text; text columns pass through."""
    if not columns:
        return df
    require_columns(df, columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    changed = {c: to_json_text(c, types[c]) for c in columns
               if isinstance(types[c], (T.StructType, T.MapType, T.ArrayType, T.VariantType))}
    return df.withColumns(changed) if changed else df
