"""Physical plan checks: pushdown into the scan and no Python evaluation."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from tallyhouse.plans.chain_transfers import clean_chain_tx, extract_window
from tallyhouse.plans.trades import resolve_trades
from tallyhouse.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_the_scan(spark, data_root):
    tx = read_table(spark, os.path.join(data_root, "sf0.01"), "chain_tx")
    sdt, edt = datetime(2025, 2, 1, tzinfo=timezone.utc), datetime(2025, 3, 3, tzinfo=timezone.utc)
    plan = plan_text(clean_chain_tx(extract_window(tx, sdt, edt)))
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(source_created_at" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan


def test_trade_resolution_reads_only_needed_columns(spark, data_root):
    trades = read_table(spark, os.path.join(data_root, "sf0.01"), "share_trades")
    plan = plan_text(resolve_trades(trades, ("trade_id", "symbol", "account_ref", "side", "status",
                                             "executed_at", "ingested_at")).select("trade_id"))
    assert "venue" not in plan and "commission" not in plan
