"""Validation operators: NULL checks, uniqueness, keep-first deduplication.

Every check has a report form (a small, lazy DataFrame computed in one aggregate pass)
and a raising form built on it. A check never collects the data, only its report row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.errors import DataValidationError
from tallyhouse.operators.columns import require_columns


def _null_condition(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    cond = F.col(name).isNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        cond = cond | F.isnan(F.col(name))
    return cond


def null_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per listed column: ordinal, column_name, nulls, passed (one aggregate pass).

    NaN counts as missing in floating point columns; blank text does not.
    """
    require_columns(df, columns)
    counts = df.agg(*[F.count_if(_null_condition(df, c)).alias(f"n{i}") for i, c in enumerate(columns)])
    stack = ", ".join(f"{i + 1}, '{c}', n{i}" for i, c in enumerate(columns))
    return counts.selectExpr(
        f"stack({len(columns)}, {stack}) as (ordinal, column_name, nulls)"
    ).select(
        F.col("ordinal").cast("int"), "column_name", F.col("nulls").cast("long"),
        (F.col("nulls") == 0).alias("passed"),
    )


def check_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise naming the first listed column holding a NULL."""
    if not columns:
        return df
    failed = null_report(df, columns).where(~F.col("passed")).orderBy("ordinal").limit(1).collect()
    if failed:
        raise DataValidationError(f"Column '{failed[0]['column_name']}' contains NULL values.")
    return df


def surplus_rows(df: DataFrame, keys: Sequence[str]) -> Column:
    """Aggregate expression: rows beyond the first of each key tuple, NULL keys equal."""
    # count(DISTINCT struct(...)) treats a NULL field like any other value; a bare
    # multi-column count(DISTINCT a, b) would drop rows with a NULL key.
    return F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(k) for k in keys]))


def unique_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows, distinct_keys, surplus for the key tuple ``keys``."""
    require_columns(df, keys)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*[F.col(k) for k in keys])).alias("distinct_keys"),
    ).withColumn("surplus", F.col("rows") - F.col("distinct_keys"))


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise with the number of surplus rows over ``keys``."""
    if not keys:
        return df
    surplus = unique_report(df, keys).first()["surplus"]
    if surplus:
        raise DataValidationError(f"{surplus} duplicate rows found on key {list(keys)}.")
    return df


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under an explicit order.

    The order must make the choice deterministic (end it with a unique tie-breaker);
    arbitrary-row operators such as dropDuplicates are deliberately not used. The
    window is partitioned by the key, so it shuffles once on the key and never gathers
    the whole input in one task.
    """
    if not keys:
        raise DataValidationError("dedup_keep_first needs at least one key column")
    if not order_by:
        raise DataValidationError("dedup_keep_first needs an explicit order")
    require_columns(df, keys)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    marker = "__keep_rank"
    return df.withColumn(marker, F.row_number().over(w)).where(F.col(marker) == 1).drop(marker)


def handle_duplicates(df: DataFrame, keys: Sequence[str], action: str = "raise",
                      order_by: Sequence[Column] | None = None) -> DataFrame:
    """``action='raise'`` fails on duplicates; ``'drop'`` keeps the first row per key."""
    if action == "raise":
        return check_unique(df, keys)
    if action == "drop":
        return dedup_keep_first(df, keys, order_by or [])
    raise DataValidationError(f"unknown duplicate action {action!r}")
