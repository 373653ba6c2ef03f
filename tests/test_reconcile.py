"""Differing records, revenue totals and missing load windows: the laws that hold for any input."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tallyhouse.operators.reconcile import record_differences
from tallyhouse.plans.backfill_plan import missing_windows
from tallyhouse.plans.revenue_totals import RevenueTotals
from tallyhouse.session import new_work_dir
from tallyhouse.sources.tables import read_table


def test_a_null_that_moves_to_another_column_is_found(spark):
    table = lambda *row: spark.createDataFrame([row], "k string, a string, b string")
    found = record_differences(table("1", "x", None), table("1", None, "x"), "k", ["a", "b"]).collect()
    assert sorted(map(tuple, found)) == [("1", "changed", "a", "x", None), ("1", "changed", "b", None, "x")]


def test_totals_continue_and_equal_a_recount(spark, small_dir):
    trades = read_table(spark, small_dir, "share_trades")
    whole = RevenueTotals(spark, new_work_dir(spark, "totals"))
    whole.take(trades)
    want = sorted(map(str, whole.changes().collect()))
    folder = new_work_dir(spark, "totals")
    for until in ("2025-03-10", "2025-08-01", "2030-01-01", "2030-01-01"):  # the last delivery is sent twice
        RevenueTotals(spark, folder).take(trades.where(F.col("ingested_at") < until))
    parts = RevenueTotals(spark, folder)
    assert sorted(map(str, parts.changes().collect())) == want
    deltas = parts.changes().groupBy("trade_date", "currency").agg(F.sum("trades_delta"), F.sum("notional_delta"), F.sum("commission_delta"))
    assert sorted(map(tuple, deltas.where("sum(trades_delta) != 0").collect()), key=str) == sorted(map(tuple, parts.totals().collect()), key=str)


def test_planned_windows_leave_no_gap(spark, small_dir):
    specs, runs = read_table(spark, small_dir, "load_specs"), read_table(spark, small_dir, "load_runs")
    now = datetime(2026, 1, 1, tzinfo=timezone.utc)
    plan = missing_windows(specs, runs, now)
    done = plan.select("target_table", F.lit("Complete").alias("status"), F.col("sdt").alias("start_load_date"), F.col("edt").alias("end_load_date"))
    assert plan.count() > 0
    assert missing_windows(specs, runs.select(done.columns).unionByName(done), now).isEmpty()
