"""Jobs without exact SQL, checked against exact versions or their stated laws."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import normalize_key
from tallyhouse.plans import analytics, loading
from tallyhouse.plans.oracles import ORACLE_SQL
from tallyhouse.session import new_work_dir
from tallyhouse.sources.tables import read_table


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_sender_estimates_within_bounds(spark, mid_dir):
    est = analytics.approx_distinct_senders(spark, mid_dir)
    tx = analytics.distinct_transactions(spark, mid_dir).select(
        F.to_date("source_created_at").alias("day"), analytics.contract_of().alias("contract"),
        normalize_key("sender_address").alias("sender"))
    exact = tx.groupBy("day", "contract").agg(F.count(F.lit(1)).alias("tx_exact"),
                                              F.count_distinct("sender").alias("senders"))
    rows = est.join(exact, ["day", "contract"], "full").collect()
    assert rows
    for r in rows:
        assert r["tx"] == r["tx_exact"]
        n, e = r["senders"], r["senders_est"]
        assert abs(e - n) <= (2 if n < 40 else 0.05 * n), (r["day"], r["contract"], n, e)


def test_small_groups_of_senders_are_counted_exactly(spark):
    # Made-up transactions. A small sketch holds its values one by one, so its count is exact and it needs little memory.
    folder = new_work_dir(spark, "senders")
    columns = {"id": F.col("id").cast("string"), "source_created_at": F.timestamp_seconds(F.lit(1735700000)),
               "contract_addr_x": (F.col("id") % 3).cast("string"), "sender_address": F.format_string("0x%d", F.col("id"))}
    spark.range(3000).select(*[c.alias(name) for name, c in columns.items()]).write.parquet(f"{folder}/chain_tx.parquet")
    assert [(r.tx, r.senders_est) for r in analytics.approx_distinct_senders(spark, folder).collect()] == [(1000, 1000)] * 3


def test_amount_quantiles_within_rank_bounds(spark, mid_dir):
    got = {r["contract"]: r for r in analytics.approx_amount_quantiles(spark, mid_dir).collect()}
    tx = (analytics.distinct_transactions(spark, mid_dir).where(F.col("eth_amt_001").isNotNull())
          .select(analytics.contract_of().alias("contract"), F.col("eth_amt_001").cast("double").alias("a")))
    values: dict[str, list[float]] = {}
    for r in tx.collect():
        values.setdefault(r["contract"], []).append(r["a"])
    assert set(got) == set(values)
    for contract, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[contract]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vals[lo - 1] <= got[contract][col] <= vals[hi - 1], (contract, col)


DATA_COLUMNS = ["chain_transfers_key", "id", "raw_number_value", "tax_hash", "ethereum_amount", "transaction_index",
                "gas_limit", "sender_address", "contract_address", "input_data", "metadata", "event_date", "is_valid",
                "raw_id_str", "raw_value_float", "dirty_text", "unique_key_test", "required_field", "confirmed_at",
                "source_created_at", "source_updated_at", "created_at"]


def test_restart_after_crash_equals_uninterrupted_series(spark, mid_dir):
    series = loading.load_until_now(spark, mid_dir)
    resumed = loading.resume_after_failure(spark, mid_dir, stop_at=2)
    assert series.select(*DATA_COLUMNS).exceptAll(resumed.select(*DATA_COLUMNS)).count() == 0
    assert resumed.select(*DATA_COLUMNS).exceptAll(series.select(*DATA_COLUMNS)).count() == 0
    assert resumed.groupBy("tax_hash").count().where("count > 1").count() == 0


def _sliced_stream_input(spark, mid_dir, slices=8):
    from pyspark.sql import Window

    folder = new_work_dir(spark, "stream-input")
    ordered = (read_table(spark, mid_dir, "chain_tx").withColumn("__pos", F.monotonically_increasing_id())
               .withColumn("__slice", F.ntile(slices).over(Window.orderBy("__pos")))).checkpoint()
    for i in range(1, slices + 1):
        (ordered.where(F.col("__slice") == i).orderBy("__pos").drop("__pos", "__slice")
         .coalesce(1).write.mode("append").parquet(folder))
    return folder
