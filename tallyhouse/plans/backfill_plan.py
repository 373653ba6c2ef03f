"""Find the time that no completed run has covered, and plan the loads that fill it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.plans.ledger import ts_lit
from tallyhouse.plans.loading import DEFAULT_NOW
from tallyhouse.sources.tables import read_table

DEFAULT_DAYS = 365


def missing_windows(specs: DataFrame, runs: DataFrame, now: datetime) -> DataFrame:
    """Load windows that cover every gap of every target between its start and ``now``.

    A target starts at its configured date, else with its first completed run. Windows of completed
    runs cover their time, ends included; where they touch or overlap there is no gap. Gaps are
    numbered by time and cut into windows of the target's length. Returns ``target_table``,
    ``gap_no``, ``sdt`` and ``edt``.
    """
    covered = runs.where("status = 'Complete' AND start_load_date <= end_load_date") \
        .select("target_table", F.col("start_load_date").alias("from"), F.col("end_load_date").alias("to"))
    first = covered.groupBy("target_table").agg(F.min("from").alias("first"))
    days = F.when(F.col("max_days_to_load") >= 1, F.col("max_days_to_load")).otherwise(DEFAULT_DAYS)
    targets = specs.join(first, "target_table", "left").select(
        "target_table", days.alias("days"), F.coalesce(F.col("forced_sdt").cast("timestamp"), "first").alias("start")).where(F.col("start") < ts_lit(now))

    # What is covered, between two marks: nothing before the start, and now.
    marks = targets.select("target_table", F.inline(F.array(*(F.struct(c.alias("from"), c.alias("to")) for c in (F.col("start"), ts_lit(now))))))
    in_order = Window.partitionBy("target_table").orderBy("from", "to")
    steps = covered.join(targets, "target_table").where((F.col("to") >= F.col("start")) & (F.col("from") < ts_lit(now))) \
        .select("target_table", F.greatest("from", "start").alias("from"), "to").unionByName(marks) \
        .withColumn("until", F.max("to").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    gaps = steps.where(F.col("from") > F.col("until")).withColumn("gap_no", F.row_number().over(Window.partitionBy("target_table").orderBy("until")))

    length = F.make_dt_interval("days")
    cut = gaps.join(targets, "target_table").withColumn("sdt", F.explode(F.sequence("until", "from", length))).where(F.col("sdt") < F.col("from"))
    return cut.select("target_table", "gap_no", "sdt", F.least(F.col("sdt") + length, "from").alias("edt"))


def backfill_plan(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Load windows for everything that the ledger shows as never loaded."""
    return missing_windows(read_table(spark, data_dir, "load_specs"), read_table(spark, data_dir, "load_runs"), now)
