"""Data-quality jobs: pre-load checks, reconciliation, volume, gaps, latency, freshness."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import is_valid_json, parse_date_text, parse_float_strict, parse_int_strict
from tallyhouse.operators.quality import daily_volume_anomalies, freshness, missing_days
from tallyhouse.operators.reconcile import record_differences
from tallyhouse.plans.accounts import TRACKED, current_accounts
from tallyhouse.plans.chain_transfers import CHANGE_COLUMNS, clean_chain_tx, window_predicate
from tallyhouse.plans.ledger import ts_lit, utc
from tallyhouse.plans.loading import DEFAULT_NOW, DEFAULT_SDT, cdc_window_extract, run_series
from tallyhouse.operators.partitions import register_partitioned_table, replace_partitions
from tallyhouse.session import new_work_dir
from tallyhouse.sources.tables import read_table

ACCOUNT_VALUES = ("display_label", *TRACKED, "source_system")


def dq_suite_report(batch: DataFrame) -> DataFrame:
    """Nine pre-load checks of an extracted chain_tx batch, one aggregate pass, one row each."""
    checks = [
        ("not_null", "tx_hash", F.col("tx_hash").isNull()),
        ("not_null", "source_updated_at", F.col("source_updated_at").isNull()),
        ("unique", "tx_hash", None),
        ("dates", "event_date", parse_date_text("event_date")[1]),
        ("int", "blck_nbr_raw_val", parse_int_strict("blck_nbr_raw_val")[1]),
        ("int", "transaction_index", parse_int_strict("transaction_index", "int")[1]),
        ("int", "raw_id_str", parse_int_strict("raw_id_str")[1]),
        ("float", "raw_value_float", parse_float_strict("raw_value_float")[1]),
        ("json", "metadata", ~is_valid_json("metadata")),
    ]
    aggs = []
    for i, (_, col, cond) in enumerate(checks):
        if cond is None:
            aggs.append((F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(col)))).alias(f"v{i}"))
        else:
            aggs.append(F.count_if(cond).alias(f"v{i}"))
    row = batch.agg(*aggs)
    stack = ", ".join(f"{i + 1}, '{name}', '{col}', v{i}" for i, (name, col, _) in enumerate(checks))
    return row.selectExpr(f"stack({len(checks)}, {stack}) as (ordinal, check_name, column_name, violations)").select(
        F.col("ordinal").cast("int"), "check_name", "column_name", F.col("violations").cast("long"),
        (F.col("violations") == 0).alias("passed"))


def dq_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pre-load checks of the default window's batch, which is loaded only if every one passed."""
    batch = cdc_window_extract(spark, data_dir)
    return load_if_allowed(batch, dq_suite_report(batch), new_work_dir(spark, "checked-load"))


def load_if_allowed(batch: DataFrame, report: DataFrame, folder: str) -> DataFrame:
    """Store a batch's check report, and load the batch only if all of its checks passed.

    The report goes to ``folder``/checks and is returned; the batch is appended to
    ``folder``/loaded. After a failed check, what was loaded before stays as it is.
    """
    rows = report.collect()  # one row per check
    stored = report.sparkSession.createDataFrame(rows, report.schema).coalesce(1)
    stored.write.mode("append").parquet(f"{folder}/checks")
    if all(row["passed"] for row in rows):
        batch.write.mode("append").parquet(f"{folder}/loaded")
    return stored


def dq_reconcile(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Per creation day, distinct keys in the source and in the loaded target, and keys
    present on one side only, after the scheduled load series."""
    runner, results = run_series(spark, data_dir, now)
    target = runner.current().select("tax_hash", "source_created_at")
    last_edt = results[-1].edt if results else utc(now)
    source = (read_table(spark, data_dir, "chain_tx")
              .where(F.col("tx_hash").isNotNull() & (F.col("source_created_at") < ts_lit(last_edt)))
              .select(F.col("tx_hash").alias("tax_hash"), F.to_date("source_created_at").alias("day"))
              .distinct())
    tgt = target.select("tax_hash", F.to_date("source_created_at").alias("day")).distinct()
    src_keys = source.select("tax_hash").distinct().withColumn("__in_src", F.lit(True))
    tgt_keys = tgt.select("tax_hash").distinct().withColumn("__in_tgt", F.lit(True))
    s = (source.join(tgt_keys, "tax_hash", "left").groupBy("day")
         .agg(F.count(F.lit(1)).alias("source_keys"),
              F.count_if(F.col("__in_tgt").isNull()).alias("missing_in_target")))
    t = (tgt.join(src_keys, "tax_hash", "left").groupBy("day")
         .agg(F.count(F.lit(1)).alias("target_keys"),
              F.count_if(F.col("__in_src").isNull()).alias("extra_in_target")))
    return (s.join(t, "day", "full")
            .select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                             ("source_keys", "target_keys", "missing_in_target", "extra_in_target")])
            .where((F.col("source_keys") > 0) | (F.col("target_keys") > 0)))


def dq_record_differences(spark: SparkSession, data_dir: str,
                          stored_before: datetime = datetime(2025, 10, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Accounts whose stored record differs from the source, with each differing column and both values.

    The stored table holds what was delivered before ``stored_before``."""
    feed = read_table(spark, data_dir, "account_updates")
    path = new_work_dir(spark, "accounts") + "/accounts"
    current_accounts(feed.where(F.col("ingested_at") < ts_lit(stored_before))).write.parquet(path)
    return record_differences(current_accounts(feed), spark.read.parquet(path), "address", ACCOUNT_VALUES)


def dq_row_count(spark: SparkSession, data_dir: str, first_day: str = "2025-01-01",
                 last_day: str = "2025-12-31") -> DataFrame:
    """Daily row volume against the trailing seven-day mean and deviation."""
    lo, hi = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    counts = (read_table(spark, data_dir, "chain_tx")
              .select(F.to_date("source_created_at").alias("day"))
              .where(F.col("day").between(lo, hi))
              .groupBy("day").agg(F.count(F.lit(1)).alias("n")))
    calendar = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    daily = (calendar.join(counts, "day", "left")
             .select("day", F.coalesce("n", F.lit(0)).cast("long").alias("rows")))
    return daily_volume_anomalies(daily).select("day", "rows", "trailing_avg", "trailing_stddev", "anomaly")


def dq_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing publication days per currency (ETH daily, fiat Monday to Friday)."""
    fx = read_table(spark, data_dir, "fx_rates")
    gaps = missing_days(fx, "currency", "rate_date", F.col("currency") != "ETH")
    return gaps.select("currency", F.col("rate_date").alias("missing_date"))


#: The feeds of a load, each with the time that loads follow.
FEED_TIMES = {"chain_tx": "source_created_at", "share_trades": "ingested_at", "account_updates": "ingested_at"}


def dq_source_date_range(spark: SparkSession, data_dir: str, first_day: str = "2025-01-01",
                         last_day: str = "2025-12-31") -> DataFrame:
    """Days on which a feed is not as expected: ``missing`` in the range, ``early`` before it
    or ``future`` after it."""
    lo, hi = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    counts = reduce(DataFrame.unionByName, (
        read_table(spark, data_dir, feed).groupBy(F.lit(feed).alias("feed"), F.to_date(time).alias("day"))
        .agg(F.count(F.lit(1)).alias("rows")) for feed, time in FEED_TIMES.items()))
    expected = spark.range(1).select(F.explode(F.array(*map(F.lit, FEED_TIMES))).alias("feed"), F.sequence(lo, hi).alias("days")) \
        .select("feed", F.explode("days").alias("day"))
    finding = F.when(F.col("rows").isNull(), "missing").when(F.col("day") < lo, "early").when(F.col("day") > hi, "future")
    return (expected.join(counts, ["feed", "day"], "full")
            .select("feed", "day", finding.alias("finding"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
            .where("finding IS NOT NULL"))


def dq_arrival_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and event day: rows, largest delay in hours, rows later than 24 hours."""
    def hours(later, earlier):
        return ((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)).cast("double")

    tx = (read_table(spark, data_dir, "chain_tx").where(F.col("confirmed_at").isNotNull())
          .dropDuplicates(["id"])
          .select(F.lit("chain_tx").alias("feed"), F.to_date("confirmed_at").alias("day"),
                  hours(F.col("source_created_at"), F.col("confirmed_at")).alias("delay")))
    trades = (read_table(spark, data_dir, "share_trades").distinct()
              .select(F.lit("share_trades").alias("feed"), F.to_date("executed_at").alias("day"),
                      hours(F.col("ingested_at"), F.col("executed_at")).alias("delay")))
    accounts = (read_table(spark, data_dir, "account_updates").distinct()
                .select(F.lit("account_updates").alias("feed"), F.to_date("updated_at").alias("day"),
                        hours(F.col("ingested_at"), F.col("updated_at")).alias("delay")))
    return (tx.unionByName(trades).unionByName(accounts)
            .groupBy("feed", "day")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("delay").alias("max_delay_hours"),
                 F.count_if(F.col("delay") > 24).alias("late_rows")))


def dq_freshness(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_NOW,
                 threshold_hours: float = 48.0) -> DataFrame:
    """Per load target: last successful run, hours since, stale flag."""
    return freshness(read_table(spark, data_dir, "load_specs"), read_table(spark, data_dir, "load_runs"),
                     utc(as_of), threshold_hours)


def ledger_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: runs by status, error rate, loaded rows and mean run duration."""
    runs = read_table(spark, data_dir, "load_runs")
    complete = F.col("status") == "Complete"
    seconds = (F.unix_micros("script_execution_end_time") - F.unix_micros("script_execution_start_time")) / F.lit(1e6)
    return (runs.groupBy("target_table").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(complete).alias("complete"),
        F.count_if(F.col("status") == "Error").alias("errors"),
        F.count_if(F.col("status") == "In Progress").alias("in_progress"),
        F.sum(F.when(complete, F.col("num_of_records"))).cast("long").alias("rows_loaded"),
        F.avg(F.when(complete, seconds)).alias("mean_seconds"),
        F.max("script_execution_start_time").alias("last_run_start"),
    ).withColumn("error_rate", (F.col("errors") / F.col("runs")).cast("double"))
     .select("target_table", "runs", "complete", "errors", "in_progress", "error_rate", "rows_loaded",
             "mean_seconds", "last_run_start"))


def ledger_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load target, every series of consecutive runs that did not complete, and how long
    it took until a run completed again."""
    complete = F.coalesce(F.col("status") == "Complete", F.lit(False))
    start, order = F.col("script_execution_start_time"), ["script_execution_start_time", "etl_runs_key"]
    in_order = Window.partitionBy("target_table").orderBy(*order)
    # Completed runs so far: the same for all runs of an outage and, less one, for the run that ends it.
    runs = (read_table(spark, data_dir, "load_runs").withColumn("ok", complete)
            .withColumn("outage", F.count_if("ok").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("ok").cast("int")))
    failed = F.when(~F.col("ok"), F.struct(*order))
    return (runs.groupBy("target_table", "outage")
            .agg(F.min(failed).alias("first"), F.count_if(~F.col("ok")).alias("failed_runs"),
                 F.min(F.when(F.col("ok"), start)).alias("recovered_at"))
            .where("failed_runs > 0")
            .select("target_table", F.row_number().over(Window.partitionBy("target_table").orderBy("outage")).alias("outage_no"),
                    F.col("first.etl_runs_key").alias("first_run_key"), "failed_runs",
                    F.col("first.script_execution_start_time").alias("started_at"), "recovered_at")
            .withColumn("hours", (F.unix_micros("recovered_at") - F.unix_micros("started_at")) / F.lit(3_600_000_000.0)))


DAILY_TRANSFER_TABLE = "warehouse.fact_daily_transfers"


def daily_transfer_fact(cleaned: DataFrame) -> DataFrame:
    """Daily transfer volume per event date and called contract from cleaned rows (one row
    per source row id), partitioned by event_date when stored."""
    return (cleaned.where(F.col("event_date").isNotNull()).dropDuplicates(["id"])
            .groupBy(F.coalesce("contract_address", F.lit("plain")).alias("contract"), "event_date")
            .agg(F.count(F.lit(1)).alias("transfers"),
                 F.sum("ethereum_amount").cast("decimal(38,18)").alias("amount")))


def daily_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily transfer fact: transfers and amount per event date and called contract from the
    rows that pass cleaning, stored partitioned by event_date and read back."""
    cleaned = clean_chain_tx(read_table(spark, data_dir, "chain_tx")).where(F.col("failed_step").isNull())
    path = new_work_dir(spark, "daily_transfers") + "/fact"
    daily_transfer_fact(cleaned).hint("rebalance", "event_date").write.partitionBy("event_date").parquet(path)
    return spark.read.parquet(path).select("event_date", "contract", "transfers", "amount")


def late_arrivals(spark: SparkSession, data_dir: str, sdt: datetime = DEFAULT_SDT,
                  days: int = 30) -> DataFrame:
    """Cleaned rows of the window whose event date lies before the window's first day.

    The daily transfer fact loaded from rows changed before the window is stored
    partitioned by event_date; the event dates of the late rows are then rebuilt from all
    rows changed up to the window's end and only those partitions are replaced.
    """
    sdt = utc(sdt)
    edt = sdt + timedelta(days=days)
    source = read_table(spark, data_dir, "chain_tx")
    cleaned_all = clean_chain_tx(source).where(F.col("failed_step").isNull())
    batch = cleaned_all.where(window_predicate(CHANGE_COLUMNS, sdt, edt))
    late = (batch.where(F.col("event_date") < F.lit(sdt.date()))
            .select("id", "tax_hash", "event_date", "source_created_at",
                    F.datediff(F.to_date("source_created_at"), F.col("event_date")).cast("int").alias("days_late"))
            .distinct())
    work = new_work_dir(spark, "late_arrivals")
    path = f"{work}/late_rows"
    late.write.parquet(path)
    late = spark.read.parquet(path)
    # The fact as loaded before the window, then its late event dates replaced.
    before = cleaned_all.where(F.greatest(*[F.col(c) for c in CHANGE_COLUMNS]) < F.lit(sdt))
    daily_transfer_fact(before).hint("rebalance", "event_date").write.partitionBy("event_date").parquet(f"{work}/fact")
    register_partitioned_table(spark, DAILY_TRANSFER_TABLE, f"{work}/fact")
    affected = late.select("event_date").distinct()
    upto = cleaned_all.where(F.least(*[F.col(c) for c in CHANGE_COLUMNS]) <= F.lit(edt))
    # Distinct event dates: bounded by the calendar, so broadcasting them is safe.
    rebuilt = daily_transfer_fact(upto.join(F.broadcast(affected), "event_date", "left_semi"))
    replace_partitions(spark, DAILY_TRANSFER_TABLE, rebuilt, affected, "event_date")
    return late

