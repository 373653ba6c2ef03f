"""Load jobs over a data folder: extracts, marks, windows, ledger rows, runs and series.

Every function takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame. Jobs that write (loads, ledgers) use a fresh folder below the session's
``spark.checkpoint.dir`` and return what they committed, read back.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.merge import assign_dense_keys, max_key
from tallyhouse.plans.chain_transfers import (
    CHAIN_TRANSFERS,
    CHANGE_COLUMNS,
    CLEANING_SPEC,
    SOURCE_TABLE,
    TARGET_SCHEMA,
    TARGET_TABLE,
    extract_window,
)
from tallyhouse.plans.ledger import (
    LEDGER_COLUMNS,
    Ledger,
    full_windows,
    high_water_mark,
    incremental_windows,
    ts_lit,
    utc,
)
from tallyhouse.plans.load import LoadRunner, LoadTarget, batch_measure
from tallyhouse.session import new_work_dir
from tallyhouse.sources.tables import LEDGER_SCHEMA, read_table

DEFAULT_NOW = datetime(2026, 1, 1, tzinfo=timezone.utc)
DEFAULT_SDT = datetime(2025, 2, 1, tzinfo=timezone.utc)
DEFAULT_EDT = datetime(2025, 3, 3, tzinfo=timezone.utc)


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SOURCE_TABLE)


# -- extract -----------------------------------------------------------------------------

def cdc_window_extract(spark: SparkSession, data_dir: str, sdt: datetime = DEFAULT_SDT,
                       edt: datetime = DEFAULT_EDT) -> DataFrame:
    """Source rows created or updated inside the closed window; exact repeats kept."""
    return extract_window(_source(spark, data_dir), utc(sdt), utc(edt))


def stamp_run_key(spark: SparkSession, data_dir: str, run_key: int = 42) -> DataFrame:
    """The window extract with the extracting run's key on every row (lineage)."""
    return cdc_window_extract(spark, data_dir).withColumn("etl_runs_key", F.lit(run_key).cast("long"))


def batch_date_range(spark: SparkSession, data_dir: str, sdt: datetime = DEFAULT_SDT,
                     edt: datetime = DEFAULT_EDT) -> DataFrame:
    """Row count, clamped data range and NULL change values of the window's batch."""
    return batch_measure(cdc_window_extract(spark, data_dir, sdt, edt), CHANGE_COLUMNS, sdt, edt)


def empty_batch_mark(spark: SparkSession, data_dir: str, start: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc),
                     end: datetime = datetime(2025, 12, 31, 23, tzinfo=timezone.utc)) -> DataFrame:
    """Per closed hourly window [h, h + 1h]: count and clamped range; empty -> 0 and h.

    One pass: each row is exploded into the (at most four) hourly windows holding one of
    its change values - the hour it falls in and, exactly on the hour, the one before -
    then aggregated per window and right-joined to the hour calendar.
    """
    start, end = utc(start), utc(end)
    hours = int((end - start).total_seconds() // 3600) + 1
    src = _source(spark, data_dir).select(*CHANGE_COLUMNS)
    candidates = []
    for c in CHANGE_COLUMNS:
        h = F.date_trunc("hour", F.col(c))
        candidates += [h, F.when(F.col(c) == h, h - F.expr("INTERVAL 1 HOUR"))]
    lo, hi = ts_lit(start), ts_lit(end)
    per_window = (src
                  .withColumn("row_min", F.least(*[F.col(c) for c in CHANGE_COLUMNS]))
                  .withColumn("row_max", F.greatest(*[F.col(c) for c in CHANGE_COLUMNS]))
                  .withColumn("window_start", F.explode(F.array_distinct(
                      F.filter(F.array(*candidates), lambda x: x.isNotNull() & (x >= lo) & (x <= hi)))))
                  .groupBy("window_start")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("row_min").alias("mn"), F.max("row_max").alias("mx")))
    calendar = (spark.range(hours).select(
        (lo + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("window_start")))
    one_hour = F.expr("INTERVAL 1 HOUR")
    return (calendar.join(per_window, "window_start", "left")
            .select("window_start",
                    F.coalesce("n", F.lit(0)).cast("long").alias("num_of_records"),
                    F.when(F.col("n").isNull(), F.col("window_start"))
                    .otherwise(F.greatest("mn", "window_start")).alias("data_min_date"),
                    F.when(F.col("n").isNull(), F.col("window_start"))
                    .otherwise(F.least("mx", F.col("window_start") + one_hour)).alias("data_max_date")))


# -- marks and windows -------------------------------------------------------------------

def high_water_mark_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: the Complete run with the highest key and its data_max_date."""
    return high_water_mark(read_table(spark, data_dir, "load_runs"))


def load_window_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-mode windows of every F target."""
    specs = read_table(spark, data_dir, "load_specs").where(F.col("load_type") == "F")
    return full_windows(specs, read_table(spark, data_dir, "load_runs"))


def load_window_incremental(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Incremental windows of every I target (fallback to full mode on a first run)."""
    specs = read_table(spark, data_dir, "load_specs").where(F.col("load_type") == "I")
    return incremental_windows(specs, read_table(spark, data_dir, "load_runs"), utc(now))


# -- ledger rows -------------------------------------------------------------------------

def ledger_open_run(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW,
                    script_version: str = "1.0.0", environment: str = "production") -> DataFrame:
    """Open an In Progress run for every loadable target, appended to a ledger folder.

    New run keys are dense above every existing key, assigned without a global window.
    """
    now = utc(now)
    specs = read_table(spark, data_dir, "load_specs")
    runs = read_table(spark, data_dir, "load_runs")
    windows = full_windows(specs.where(F.col("load_type") == "F"), runs).unionByName(
        incremental_windows(specs.where(F.col("load_type") == "I"), runs, now))
    loadable = (windows.where(F.col("status").isin("ok", "fallback_full"))
                .join(specs.select("target_table", "load_type", "sources"), "target_table"))
    base = max_key(runs, "etl_runs_key")
    keyed = assign_dense_keys(loadable, ["target_table"], "etl_runs_key", base)
    now_col = ts_lit(now)
    rows = keyed.select(
        "etl_runs_key",
        F.when(F.col("status") == "fallback_full", F.lit("F")).otherwise(F.col("load_type")).alias("load_type"),
        "sources", F.lit(script_version).alias("script_version"), F.lit(environment).alias("environment"),
        F.lit("dwh").alias("target_database"), "target_table", F.lit("In Progress").alias("status"),
        F.col("sdt").alias("start_load_date"), F.col("edt").alias("end_load_date"),
        now_col.alias("script_execution_start_time"), now_col.alias("created_at"),
        *[F.lit(None).cast(LEDGER_SCHEMA[c].dataType).alias(c) for c in
          ("num_of_records", "prev_max_date", "data_min_date", "data_max_date", "script_execution_end_time")],
        now_col.alias("modified_at"),
    )
    ledger = Ledger(spark, new_work_dir(spark, "ledger_open_run") + "/ledger", history=runs)
    ledger.append(rows)
    keys = spark.read.parquet(ledger.path).select("etl_runs_key")
    return ledger.state().join(keys, "etl_runs_key", "left_semi").select(*LEDGER_COLUMNS)


def close_stale_runs(runs: DataFrame, now: datetime) -> DataFrame:
    """Closing rows (status Error, end time now) for runs still In Progress."""
    now_col = ts_lit(now)
    return (runs.where(F.col("status") == "In Progress")
            .withColumns({"status": F.lit("Error"), "script_execution_end_time": now_col,
                          "modified_at": now_col})
            .select(*LEDGER_COLUMNS))


def ledger_close_run(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Close every run left In Progress as Error, recorded as appended closing events."""
    runs = read_table(spark, data_dir, "load_runs")
    ledger = Ledger(spark, new_work_dir(spark, "ledger_close_run") + "/ledger", history=runs)
    closing = close_stale_runs(ledger.state(), utc(now))
    ledger.append(closing)
    keys = spark.read.parquet(ledger.path).select("etl_runs_key")
    return ledger.state().join(keys, "etl_runs_key", "left_semi").select(*LEDGER_COLUMNS)


# -- loads of warehouse.chain_transfers ---------------------------------------------------

def _spec_row(spark: SparkSession, data_dir: str) -> dict:
    row = read_table(spark, data_dir, "load_specs").where(F.col("target_table") == TARGET_TABLE).first()
    return row.asDict()


def chain_transfers_runner(spark: SparkSession, data_dir: str, work: str, history: DataFrame | None,
                           sources: str) -> LoadRunner:
    target = LoadTarget(CHAIN_TRANSFERS, CLEANING_SPEC, CHANGE_COLUMNS, sources)
    ledger = Ledger(spark, f"{work}/ledger", history=history)
    return LoadRunner(spark, _source(spark, data_dir), target, ledger, f"{work}/target")


def _committed(spark: SparkSession, runner: LoadRunner) -> DataFrame:
    return runner.current().select(*[f.name for f in TARGET_SCHEMA.fields])


def incremental_load(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW,
                     run_key: int | None = None) -> DataFrame:
    """One scheduled load of warehouse.chain_transfers into an empty target.

    The window comes from the spec and the given ledger; a failed run returns no rows.
    """
    spec = _spec_row(spark, data_dir)
    runner = chain_transfers_runner(spark, data_dir, new_work_dir(spark, "incremental_load"),
                                    read_table(spark, data_dir, "load_runs"), spec["sources"])
    runner.run(utc(now), spec["load_type"], spec, run_key=run_key)
    return _committed(spark, runner)


def full_load_from_date(spark: SparkSession, data_dir: str, start: datetime = datetime(2025, 5, 1, tzinfo=timezone.utc),
                        days: int | None = None, now: datetime = DEFAULT_NOW, run_key: int = 1) -> DataFrame:
    """Forced-start full load of N days into an empty target, whatever the mark."""
    spec = _spec_row(spark, data_dir)
    n = days if days is not None else (spec.get("max_days_to_load") or 365)
    sdt = utc(start)
    runner = chain_transfers_runner(spark, data_dir, new_work_dir(spark, "full_load_from_date"), None,
                                    spec["sources"])
    runner.run(utc(now), "F", spec, run_key=run_key, window=(sdt, sdt + timedelta(days=n)))
    return _committed(spark, runner)


def run_series(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW):
    """Scheduled incremental series from the configured start, empty target and ledger."""
    spec = _spec_row(spark, data_dir)
    runner = chain_transfers_runner(spark, data_dir, new_work_dir(spark, "load_until_now"), None,
                                    spec["sources"])
    results = runner.run_until(utc(now), spec, first_key=1)
    return runner, results


def load_until_now(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Target after the scheduled series of loads up to now (or the first failing run)."""
    runner, _ = run_series(spark, data_dir, now)
    return _committed(spark, runner)


def resume_after_failure(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW,
                         stop_at: int = 2) -> DataFrame:
    """Series killed during run ``stop_at`` (ledger row open, version half written), then
    restarted on the same ledger and target folder until the normal stop condition."""
    now = utc(now)
    spec = _spec_row(spark, data_dir)
    work = new_work_dir(spark, "resume_after_failure")
    runner = chain_transfers_runner(spark, data_dir, work, None, spec["sources"])
    key = 1
    while key < stop_at:
        w = runner.ledger.window(spec, now, load_type="I")
        if w.status in ("no_start", "ahead") or w.sdt >= now:
            break
        result = runner.run(now, "F" if w.status == "fallback_full" else "I", spec, run_key=key,
                            window=(w.sdt, w.edt))
        key += 1
        if result.status != "Complete":
            break
    # The killed run: its ledger row is open and part of its version folder exists.
    w = runner.ledger.window(spec, now, load_type="I")
    if w.status not in ("no_start", "ahead") and w.sdt < now:
        runner.ledger.open_run(key, "I", spec["sources"], TARGET_TABLE, w.sdt, w.edt, now)
        staged = runner.stage(key, w.sdt, w.edt).drop("failed_step", "failed_column", "failed_value")
        partial = staged.limit(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in TARGET_SCHEMA.fields])
        partial.write.mode("overwrite").parquet(f"{work}/target/v{key}-killed")
    # Restart: a new runner over the same ledger and target folder.
    restarted = chain_transfers_runner(spark, data_dir, work, None, spec["sources"])
    restarted.run_until(now, spec)
    return _committed(spark, restarted)


def load_series_report(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """What the ledger recorded about each run of the scheduled load series up to now."""
    runner, _ = run_series(spark, data_dir, now)
    return runner.ledger.state().select(
        "etl_runs_key", "load_type", "start_load_date", "end_load_date", "num_of_records", "data_min_date",
        "data_max_date", "prev_max_date", "status")


def backfill(spark: SparkSession, data_dir: str, start: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc),
             end: datetime = datetime(2026, 1, 1, tzinfo=timezone.utc), step_days: int = 30,
             now: datetime = DEFAULT_NOW, first_key: int = 1) -> DataFrame:
    """Historical reload in windows of ``step_days``: per-window statistics and status.

    Each window is a full load of its own: it is merged into the committed target and has its
    own ledger row. A window that fails validation leaves the target as it was, and later
    windows go on.
    """
    runner = chain_transfers_runner(spark, data_dir, new_work_dir(spark, "backfill"), None, SOURCE_TABLE)
    runs = runner.backfill(start, end, step_days, now, first_key)
    # One row for each window.
    return spark.createDataFrame(
        [(i, r.sdt, r.edt, r.rows, r.data_min_date, r.data_max_date, r.status) for i, r in enumerate(runs)],
        "window_no int, sdt timestamp, edt timestamp, rows_extracted long, data_min_date timestamp, "
        "data_max_date timestamp, status string")
