"""Generic data-quality operators: schema drift, volume anomalies, date gaps, freshness."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def schema_drift(spark: SparkSession, declared: T.StructType, observed: T.StructType) -> DataFrame:
    """Added, removed and retyped columns (names compared case-insensitively)."""
    dec = {f.name.lower(): f for f in declared.fields}
    obs = {f.name.lower(): f for f in observed.fields}
    rows = []
    for name, f in dec.items():
        if name not in obs:
            rows.append((f.name, "removed", f.dataType.simpleString(), None))
        elif obs[name].dataType != f.dataType:
            rows.append((f.name, "retyped", f.dataType.simpleString(), obs[name].dataType.simpleString()))
    for name, f in obs.items():
        if name not in dec:
            rows.append((f.name, "added", None, f.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "column_name string, change string, declared_type string, observed_type string")


def daily_volume_anomalies(daily: DataFrame, day: str = "day", rows: str = "rows",
                           lookback: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Trailing mean and sample stddev of the previous ``lookback`` days; anomaly flag.

    ``daily`` has one row per calendar day (zeros included). The window is ordered by
    day over a table with one row per day, so it is small whatever the data volume.
    """
    w = Window.orderBy(day).rowsBetween(-lookback, -1)
    n = F.count(rows).over(w)
    avg = F.when(n >= 2, F.avg(rows).over(w))
    std = F.when(n >= 2, F.stddev_samp(rows).over(w))
    out = daily.withColumn("trailing_avg", avg.cast("double")).withColumn("trailing_stddev", std.cast("double"))
    anomaly = ((F.col("trailing_stddev").isNotNull()
                & (F.abs(F.col(rows) - F.col("trailing_avg")) > sigmas * F.col("trailing_stddev")))
               | (F.col(rows) == 0))
    return out.withColumn("anomaly", F.coalesce(anomaly, F.lit(False)))


def missing_days(observed: DataFrame, key: str, day: str, weekdays_only: Column) -> DataFrame:
    """Per key, days between its first and last observed day that are not observed.

    ``weekdays_only`` (a boolean expression over ``key``) limits the expectation to
    Monday-Friday. Expected days are generated per key with ``sequence`` (bounded by the
    key's span) and anti-joined with the observed days.
    """
    present = observed.select(key, day).distinct()
    spans = present.groupBy(key).agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    expected = (spans.withColumn("__wk", weekdays_only)
                .select(key, "__wk", F.explode(F.sequence("lo", "hi")).alias(day))
                .where(~F.col("__wk") | (F.dayofweek(day).between(2, 6)))
                .drop("__wk"))
    return expected.join(present, [key, day], "left_anti")


def freshness(targets: DataFrame, runs: DataFrame, as_of: datetime, threshold_hours: float) -> DataFrame:
    """Per target: last successful run end, lag in hours, stale flag."""
    last = (runs.where(F.col("status") == "Complete").groupBy("target_table")
            .agg(F.max("script_execution_end_time").alias("last_success")))
    lag = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("last_success")) / F.lit(3_600_000_000.0)
    return (targets.select("target_table").join(last, "target_table", "left")
            .withColumn("lag_hours", lag.cast("double"))
            .withColumn("stale", F.col("last_success").isNull() | (F.col("lag_hours") > threshold_hours)))


def staging_checks(staged: DataFrame, table: str, keys: Sequence[str], received_at: str) -> DataFrame:
    """Checks of a staged delivery before it is loaded, one aggregate, one row each.

    ``null_keys`` counts rows without a key and blocks the load; ``repeated_rows`` (surplus exact
    copies) and ``missing_days`` (days without rows between the first and the last) only report.
    """
    day = F.to_date(received_at)
    missing_key = reduce(lambda a, b: a | b, (F.col(k).isNull() for k in keys))
    found = staged.agg(
        F.count_if(missing_key).alias("null_keys"),
        (F.count("*") - F.count_distinct(F.struct(*staged.columns))).alias("repeated_rows"),
        F.coalesce(F.datediff(F.max(day), F.min(day)) + 1 - F.count_distinct(day), F.lit(0)).cast("long").alias("missing_days"))
    checks = F.array(*(F.struct(F.lit(c).alias("check_name"), F.col(c).alias("violations"), F.lit(c == "null_keys").alias("blocks"))
                       for c in found.columns))
    return found.select(F.lit(table).alias("table_name"), F.inline(checks))


def blocking_findings(report: Sequence[Row]) -> list[str]:
    """The findings of a report that must stop the load, as text."""
    return [f"{r.table_name} has {r.violations} {r.check_name}" for r in report if r.blocks and r.violations]
