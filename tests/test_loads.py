"""Load scenarios on small hand-made tables: merge rules, marks, windows, run outcomes."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import DataValidationError
from tallyhouse.operators.merge import TargetTable, assign_dense_keys, merge_upsert, merge_with_audit, require_valid_keys
from tallyhouse.operators.transform import TransformSpec
from tallyhouse.plans import load
from tallyhouse.plans.chain_transfers import CHAIN_TRANSFERS, CHANGE_COLUMNS, CLEANING_SPEC
from tallyhouse.plans.ledger import Ledger, high_water_mark, incremental_windows, full_windows
from tallyhouse.plans.load import LoadRunner, LoadTarget
from tallyhouse.session import new_work_dir
from tallyhouse.sources.tables import CHAIN_TX_SCHEMA, LEDGER_SCHEMA
from tallyhouse.sources.target_versions import NO_VALUE, read_version, write_version

UTC = timezone.utc


def ts(m, d, h=0):
    return datetime(2024, m, d, h, tzinfo=UTC)


def test_merge_overwrites_every_column_and_keeps_keys(spark):
    schema = "k string, v int, sk long, created_at timestamp, modified_at timestamp, etl_runs_key long"
    table = TargetTable("t", spark.createDataFrame([], schema).schema, ("k",), "sk")
    target = spark.createDataFrame([("a", 1, 10, ts(1, 1), ts(1, 1), 1), ("b", 2, 11, ts(1, 1), ts(1, 1), 1)], schema)
    batch = spark.createDataFrame([("b", None), ("c", 3)], "k string, v int")
    out = {r["k"]: r for r in merge_with_audit(target, batch, table, 2, ts(2, 1)).collect()}
    assert out["a"]["v"] == 1 and out["a"]["etl_runs_key"] == 1
    assert out["b"]["v"] is None and out["b"]["sk"] == 11 and out["b"]["etl_runs_key"] == 2
    assert out["b"]["created_at"] == datetime(2024, 1, 1) and out["b"]["modified_at"] == datetime(2024, 2, 1)
    assert out["c"]["sk"] == 12 and out["c"]["created_at"] == datetime(2024, 2, 1)


def test_plain_upsert_and_bad_batches(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("b", None), ("c", 3)], "k string, v int")
    assert sorted(tuple(r) for r in merge_upsert(target, batch, ["k"]).collect()) == [("a", 1), ("b", None), ("c", 3)]
    with pytest.raises(DataValidationError):
        require_valid_keys(spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int"), ["k"])
    with pytest.raises(DataValidationError):
        require_valid_keys(spark.createDataFrame([(None, 1)], "k string, v int"), ["k"])


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_dense_keys_do_not_depend_on_partitioning(spark, partitions):
    df = spark.range(0, 500).select(F.format_string("k%04d", "id").alias("k")).repartition(partitions)
    keyed = assign_dense_keys(df, ["k"], "key", 100)
    rows = sorted((r["k"], r["key"]) for r in keyed.collect())
    assert [k for _, k in rows] == list(range(101, 601))


def _runs(spark, rows):
    full = []
    for key, status, data_max in rows:
        full.append((key, "I", "s", "1", "p", "dwh", "t", status, ts(1, 1), ts(1, 2), ts(1, 1), ts(1, 1), 1,
                     None, None, data_max, None, ts(1, 1)))
    return spark.createDataFrame(full, LEDGER_SCHEMA)


def test_mark_is_data_max_of_highest_complete_run(spark):
    runs = _runs(spark, [(1, "Complete", ts(1, 21)), (2, "Complete", ts(1, 5)), (3, "Error", ts(1, 30))])
    row = high_water_mark(runs).first()
    assert row["etl_runs_key"] == 2 and row["mark"] == datetime(2024, 1, 5)


SPEC_SCHEMA = ("target_table string, load_type string, forced_sdt date, max_days_to_load int, "
               "increment_sdt boolean, sources string, business_key string, change_columns string")


def _spec(spark, load_type, forced=None, increment=False):
    return spark.createDataFrame([("t", load_type, forced, 10, increment, "s", "k", "c")], SPEC_SCHEMA)


def test_windows(spark):
    now = ts(2, 15)
    no_runs = spark.createDataFrame([], LEDGER_SCHEMA)
    mark_0111 = _runs(spark, [(1, "Complete", ts(1, 11))])
    mark_0210 = _runs(spark, [(1, "Complete", ts(2, 10))])

    def one(df):
        r = df.first()
        return r["sdt"], r["edt"], r["status"]

    assert one(full_windows(_spec(spark, "F", date(2024, 2, 10)), no_runs)) == (
        datetime(2024, 2, 10), datetime(2024, 2, 20), "ok")
    assert one(full_windows(_spec(spark, "F"), mark_0111)) == (datetime(2024, 1, 11), datetime(2024, 1, 21), "ok")
    assert one(full_windows(_spec(spark, "F"), no_runs))[2] == "no_start"
    assert one(incremental_windows(_spec(spark, "I"), mark_0210, now)) == (
        datetime(2024, 2, 10), datetime(2024, 2, 15), "ok")
    assert one(incremental_windows(_spec(spark, "I", increment=True), mark_0111, now)) == (
        datetime(2024, 1, 12), datetime(2024, 1, 22), "ok")
    assert one(incremental_windows(_spec(spark, "I", date(2024, 1, 1)), no_runs, now))[2] == "fallback_full"
    assert one(incremental_windows(_spec(spark, "I"), no_runs, now))[2] == "no_start"


def _tx(i, created, updated, tx_hash=None):
    # Made-up transaction rows for the test.
    return (str(i), "100", tx_hash or f"0x{i:064x}", None, created, updated, "1", None, " 0xabc ", None,
            "0x\\00", '{"a": 1}', "2024-01-02", created, True, "5.0", "1.5", "memo\n", f"u{i}", "r")


@pytest.fixture()
def runner_factory(spark):
    def make(rows):
        source = spark.createDataFrame(rows, CHAIN_TX_SCHEMA)
        work = new_work_dir(spark, "test-load")
        target = LoadTarget(CHAIN_TRANSFERS, CLEANING_SPEC, CHANGE_COLUMNS, "chain.chain_tx")
        return LoadRunner(spark, source, target, Ledger(spark, f"{work}/ledger"), f"{work}/target")
    return make


def test_runs_boundaries_clamping_empty_and_replay(spark, runner_factory):
    rows = [_tx(1, ts(1, 11), ts(1, 11)),           # exactly at sdt
            _tx(2, ts(1, 21), ts(1, 21)),           # exactly at edt
            _tx(3, ts(1, 2), ts(1, 15)),            # created before, updated inside
            _tx(4, ts(1, 20), ts(1, 25)),           # created inside, updated after
            _tx(5, ts(3, 1), ts(3, 1))]             # outside
    runner = runner_factory(rows)
    spec = {"target_table": CHAIN_TRANSFERS.name, "load_type": "F", "max_days_to_load": 10}
    first = runner.run(ts(2, 15), "F", spec, run_key=1, forced_sdt=ts(1, 11))
    assert first.status == "Complete" and first.rows == 4
    assert first.data_min_date == ts(1, 11) and first.data_max_date == ts(1, 21)
    target1 = {r["tax_hash"]: r for r in runner.current().collect()}
    assert len(target1) == 4
    assert all(r["sender_address"] == "0xabc" and r["input_data"] == "0x00" for r in target1.values())
    # Replay of the same window: only run key and modified time change.
    again = runner.run(ts(2, 16), "F", spec, run_key=2, forced_sdt=ts(1, 11))
    assert again.status == "Complete"
    target2 = {r["tax_hash"]: r for r in runner.current().collect()}
    for k, r in target2.items():
        assert r["chain_transfers_key"] == target1[k]["chain_transfers_key"]
        assert r["created_at"] == target1[k]["created_at"]
        assert r["etl_runs_key"] == 2
    # An empty window completes with count 0 and the mark at its start.
    empty = runner.run(ts(2, 16), "F", spec, run_key=3, window=(ts(2, 1), ts(2, 2)))
    assert empty.status == "Complete" and empty.rows == 0 and empty.data_max_date == ts(2, 1)
    assert runner.ledger.mark(CHAIN_TRANSFERS.name)[1] == ts(2, 1)


def test_keys_of_large_batches_are_not_broadcast(spark, runner_factory, monkeypatch):
    merged = []
    monkeypatch.setattr(load, "merge_with_audit", lambda *args, **named: merged.append(merge_with_audit(*args, **named)) or merged[-1])
    runner = runner_factory([])
    path = new_work_dir(spark, "batch")
    columns = [f for f in CHAIN_TRANSFERS.schema if f.name in CHAIN_TRANSFERS.data_columns]
    # A made-up row; only its number of rows, as told to the merge, makes the batch a large one.
    spark.range(1).select(*[F.lit("0x1" if f.name == "tax_hash" else None).cast(f.dataType).alias(f.name) for f in columns]).write.parquet(path)
    runner.versions.merge(spark.read.parquet(path), 1_000_000, 1, ts(1, 1))
    plan = merged[0]._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "tax_hash" in line]
    assert joins and not [line for line in joins if "Broadcast" in line]


def test_bad_batch_leaves_target_and_mark(spark, runner_factory):
    rows = [_tx(1, ts(1, 11), ts(1, 12)), _tx(2, ts(1, 12), ts(1, 12), tx_hash="0xdup"),
            _tx(3, ts(1, 13), ts(1, 13), tx_hash="0xdup"), _tx(4, ts(1, 1), ts(1, 2))]
    runner = runner_factory(rows)
    spec = {"target_table": CHAIN_TRANSFERS.name, "load_type": "F"}
    ok = runner.run(ts(2, 15), "F", spec, run_key=1, window=(ts(1, 1), ts(1, 5)))
    assert ok.status == "Complete"
    before = sorted(r["tax_hash"] for r in runner.current().collect())
    bad = runner.run(ts(2, 15), "I", spec, run_key=2, window=(ts(1, 10), ts(1, 20)))
    assert bad.status == "Error"
    assert sorted(r["tax_hash"] for r in runner.current().collect()) == before
    assert runner.ledger.mark(CHAIN_TRANSFERS.name)[0] == 1
    status = {r["etl_runs_key"]: r["status"] for r in runner.ledger.state().collect()}
    assert status == {1: "Complete", 2: "Error"}


def test_a_version_takes_untouched_partitions_from_the_one_before(spark):
    schema = "k string, v int, sk long, created_at timestamp, modified_at timestamp, etl_runs_key long, month string"
    table = TargetTable("stored.months", spark.createDataFrame([], schema).schema, ("k",), "sk", partition_by=("p", "month"))
    root = new_work_dir(spark, "versions")
    rows = [("a", 1, 1, ts(1, 1), ts(1, 1), 1, "2024-01"), ("b", 2, 2, ts(1, 1), ts(1, 1), 1, "2024-02"),
            ("c", 3, 3, ts(1, 1), ts(1, 1), 1, "a/b=c"), ("d", 4, 4, ts(1, 1), ts(1, 1), 1, None)]
    v1 = write_version(spark, table, root, None, spark.createDataFrame(rows, schema), {"2024-01", "2024-02", "a/b=c", NO_VALUE}, 1)
    # Run 2 rewrites 2024-02 (b changes) and empties 2024-01 (a moved to 2024-02).
    rebuilt = spark.createDataFrame([("b", 20, 2, ts(1, 1), ts(2, 1), 2, "2024-02"),
                                     ("a", 10, 1, ts(1, 1), ts(2, 1), 2, "2024-02")], schema)
    v2 = write_version(spark, table, root, v1, rebuilt, {"2024-01", "2024-02"}, 2)

    def values(version, only=None):
        return sorted((r["k"], r["v"]) for r in read_version(spark, table, version, only).collect())

    assert values(v2) == [("a", 10), ("b", 20), ("c", 3), ("d", 4)]
    assert values(v2, {"2024-01", NO_VALUE}) == [("d", 4)]
    assert values(v1) == [("a", 1), ("b", 2), ("c", 3), ("d", 4)]
    files = read_version(spark, table, v2, {"2024-02"}).inputFiles()
    assert files and all("2024-02" in f for f in files)
    # A write that breaks off leaves no trace in any version, also when the run is tried again.
    broken = rebuilt.withColumn("v", F.when(F.col("k") == "a", F.raise_error(F.lit("broken"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="broken"):
        write_version(spark, table, root, v2, broken, {"2024-02"}, 3)
    v3 = write_version(spark, table, root, v2, rebuilt, {"2024-02"}, 3)
    assert values(v3) == values(v2) == [("a", 10), ("b", 20), ("c", 3), ("d", 4)]


def test_backfill_stores_border_rows_with_both_windows(spark):
    # Made-up rows; the second lies on the border of two windows, the third changed in another one later.
    table = TargetTable("stored.borders", spark.createDataFrame([], "k string, sk long, created_at timestamp, modified_at timestamp, "
                        "etl_runs_key long, made timestamp, changed timestamp").schema, ("k",), "sk", partition_by=("p", "date_format(made, 'yyyy-MM')"))
    rows = [("a", ts(1, 1), ts(1, 1)), ("b", ts(1, 11), ts(1, 11)), ("c", ts(1, 5), ts(1, 25)), ("d", ts(1, 26), ts(1, 27)), ("e", ts(1, 25, 1), ts(2, 1))]
    source = spark.createDataFrame(rows, "k string, made timestamp, changed timestamp")
    target = LoadTarget(table, TransformSpec(), ("made", "changed"), "borders")
    work = new_work_dir(spark, "borders")
    runner = LoadRunner(spark, source, target, Ledger(spark, f"{work}/ledger"), f"{work}/target")
    runs = runner.backfill(ts(1, 1), ts(1, 26), 10, ts(3, 1))
    assert [(r.run_key, r.status, r.rows) for r in runs] == [(1, "Complete", 3), (2, "Complete", 1), (3, "Complete", 3)]
    assert sorted(r["k"] for r in runner.current().collect()) == ["a", "b", "c", "d", "e"]
    fresh = Ledger(spark, f"{work}/ledger")
    assert fresh.mark(table.name) == runner.ledger.mark(table.name) == (3, ts(1, 26))
    assert fresh.committed(table.name) == runner.ledger.committed(table.name)
