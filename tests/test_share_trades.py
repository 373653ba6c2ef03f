"""The trade feed loaded with its own transformation; reloads over an existing target."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from tallyhouse.plans import loading
from tallyhouse.plans.share_trades import SHARE_TRADES, TARGET_ROWS_SQL, load_share_trades, share_trades_runner
from tallyhouse.session import new_work_dir
from tallyhouse.sources.tables import read_table
from tests.compare import duckdb_rows, normalized, spark_rows


def day(month: int, year: int = 2025) -> datetime:
    return datetime(year, month, 1, tzinfo=timezone.utc)


def _keys(runner) -> dict:
    return {r[0]: r[1] for r in runner.current().select("trade_id", "share_trades_key").collect()}


def test_loaded_trades_match_reference_sql(spark, small_dir):
    got = load_share_trades(spark, small_dir)
    columns, want = duckdb_rows(TARGET_ROWS_SQL, small_dir)
    assert got.columns == SHARE_TRADES.schema.names
    assert normalized(spark_rows(got, columns)) == normalized(want)
    assert got.select("share_trades_key").distinct().count() == len(want)


def test_backfill_merges_into_the_committed_target(spark, small_dir):
    trades, now = read_table(spark, small_dir, "share_trades"), day(2, 2026)
    runner = share_trades_runner(spark, trades, new_work_dir(spark, "trades"))
    runner.run(now, "F", run_key=1, window=(day(2), day(7)))
    before = _keys(runner)
    runs = runner.backfill(day(1), day(4), 30, now, first_key=2)
    after = _keys(runner)
    assert [r.status for r in runs] == ["Complete"] * 3
    assert len(after) > len(before) and {k: after[k] for k in before} == before
    assert runner.ledger.mark(SHARE_TRADES.name)[1] <= day(4)
    runner.run(now, "I", days=400)
    assert len(_keys(runner)) == trades.select("trade_id").distinct().count()


def test_failing_transformation_leaves_the_target(spark, small_dir):
    runner = share_trades_runner(spark, read_table(spark, small_dir, "share_trades"), new_work_dir(spark, "trades"))
    runner.run(day(7), "F", run_key=1, window=(day(1), day(2)))
    before = _keys(runner)

    def fail(window):
        raise ValueError("made up for the test")

    runner.target.transform = fail
    with pytest.raises(ValueError):
        runner.run(day(7), "F", run_key=2, window=(day(2), day(3)))
    assert _keys(runner) == before
    assert {r["etl_runs_key"]: r["status"] for r in runner.ledger.state().collect()} == {1: "Complete", 2: "Error"}


def test_series_report_follows_the_mark(spark, small_dir):
    report = loading.load_series_report(spark, small_dir).orderBy("etl_runs_key").collect()
    assert [r["etl_runs_key"] for r in report] == list(range(1, len(report) + 1))
    assert [r["load_type"] for r in report] == ["F"] + ["I"] * (len(report) - 1)
    assert report[0]["prev_max_date"] is None
    for run, following in zip(report, report[1:]):
        assert run["status"] == "Complete" and following["prev_max_date"] == run["data_max_date"] == following["start_load_date"]
    last = report[-1]
    assert (last["status"] == "Error") == (last["num_of_records"] is None) == (last["data_max_date"] is None)
