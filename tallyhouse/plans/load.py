"""One incremental warehouse load, and series of them.

A run:

1. takes its window from the spec and the ledger (or a forced start date),
2. opens an ``In Progress`` ledger row,
3. extracts the source rows changed in the window (filter pushed into the scan),
4. cleans them with the target's spec and writes the flagged batch to a staging folder,
   so the source is read once and the lineage is cut,
5. validates the staged batch in one aggregate (cleaning failures, invalid JSON, NULL or
   repeated keys, NULL change values) and measures its count and clamped data range,
6. merges it into the current target version and writes the result to a new folder,
7. closes the ledger row ``Complete`` with the new location, which commits the version.

Any failure closes the run as ``Error`` and leaves the target and the mark unchanged.
A crash leaves the run ``In Progress``; it never counts for the mark and its folder is
never the current version, so a restart simply loads the window again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import ConfigError, DataValidationError
from tallyhouse.operators.checks import surplus_rows
from tallyhouse.operators.merge import TargetTable, merge_with_audit
from tallyhouse.operators.transform import ROW_CHECKS, TransformSpec, clean_with_flags, first_failure
from tallyhouse.plans.chain_transfers import window_predicate
from tallyhouse.plans.ledger import Ledger, from_micros, utc
from tallyhouse.sources.target_versions import partition_value, read_version, write_version

WINDOW_COLUMN = "__window"
# Keys of larger batches are joined by shuffles only: a broadcast gathers them on the driver, and Spark
# decides on one by the compressed size of the staged files, which says little about the keys.
MAX_BROADCAST_ROWS = 100_000


@dataclass
class RunResult:
    run_key: int
    status: str
    sdt: datetime | None = None
    edt: datetime | None = None
    rows: int = 0
    data_min_date: datetime | None = None
    data_max_date: datetime | None = None
    prev_mark: datetime | None = None
    location: str | None = None
    error: str | None = None


def batch_measure(batch: DataFrame, change_columns: tuple[str, ...], sdt: datetime, edt: datetime) -> DataFrame:
    """One row: num_of_records, clamped data range and NULL change values of a batch.

    data_min_date = max(smallest change value, sdt), data_max_date = min(largest, edt);
    both are sdt for an empty batch. ``greatest``/``least`` skip NULLs.
    """
    lo, hi = F.lit(utc(sdt)).cast("timestamp"), F.lit(utc(edt)).cast("timestamp")
    smallest = F.least(*[F.min(c) for c in change_columns]) if len(change_columns) > 1 else F.min(change_columns[0])
    largest = F.greatest(*[F.max(c) for c in change_columns]) if len(change_columns) > 1 else F.max(change_columns[0])
    any_null = F.greatest(*[F.col(c).isNull() for c in change_columns]) if len(change_columns) > 1 \
        else F.col(change_columns[0]).isNull()
    n = F.count(F.lit(1))
    return batch.agg(
        n.cast("long").alias("num_of_records"),
        F.when(n == 0, lo).otherwise(F.greatest(smallest, lo)).alias("data_min_date"),
        F.when(n == 0, lo).otherwise(F.least(largest, hi)).alias("data_max_date"),
        F.count_if(any_null).cast("long").alias("null_change_values"),
    )


class TargetVersions:
    """Committed versions of a target as recorded in the ledger.

    A version of a partitioned target (``partition_by`` set) is a catalog table, and a merge
    rewrites only the partitions it touches; other targets are written whole, one folder per
    version.
    """

    def __init__(self, spark: SparkSession, table: TargetTable, ledger: Ledger, root: str):
        self.spark = spark
        self.table = table
        self.ledger = ledger
        self.root = root.rstrip("/")

    def committed(self) -> tuple[DataFrame, int, str | None]:
        """(rows of the committed version, its largest surrogate key, its location)."""
        location, top_key = self.ledger.committed(self.table.name)
        if location is None:
            return self.table.empty(self.spark), 0, None
        if self.table.partition_by:
            return read_version(self.spark, self.table, location), top_key, location
        return self.spark.read.schema(self.table.schema).parquet(location), top_key, location

    def merge(self, batch: DataFrame, rows: int, run_key: int, now: datetime) -> tuple[str, int | None]:
        """Write the version that upserts ``batch`` (validated, unique keys, ``rows`` rows); returns
        its location and largest surrogate key. The caller commits it in the ledger."""
        if rows > MAX_BROADCAST_ROWS:
            batch = batch.hint("merge")
        current, top_key, location = self.committed()
        stats: dict = {}
        keys = list(self.table.business_key)
        if not self.table.partition_by:
            merged = merge_with_audit(current, batch, self.table, run_key, now,
                                      base_key=top_key, stats=stats)
            out = f"{self.root}/v{run_key}-{uuid.uuid4().hex[:8]}"
            merged.write.mode("errorifexists").parquet(out)
            return out, stats.get("max_key")
        part = partition_value(self.table)
        # Touched partitions: those of the batch rows and those holding existing versions
        # of the batch keys (found from the key and partition columns only).
        existing = current.select(*keys, part.alias("__p")).join(batch.select(*keys), keys, "left_semi")
        touched_df = batch.select(part.alias("__p")).union(existing.select("__p")).distinct()
        # One row per partition value: bounded by the calendar.
        touched = {r[0] for r in touched_df.collect()}
        scope = current if location is None else read_version(self.spark, self.table, location, only=touched)
        merged = merge_with_audit(scope, batch, self.table, run_key, now,
                                  base_key=top_key, stats=stats)
        version = write_version(self.spark, self.table, self.root, location, merged, touched, run_key)
        return version, stats.get("max_key")


@dataclass
class LoadTarget:
    """Everything a run needs to know about one source -> target load.

    ``transform`` is the project's own step between cleaning and validation: it takes the
    extracted rows of one window and returns those to merge. It must keep the columns
    ``failed_step``, ``failed_column`` and ``failed_value`` of cleaning.
    """

    table: TargetTable
    spec: TransformSpec
    change_columns: tuple[str, ...]
    sources: str
    transform: Callable[[DataFrame], DataFrame] | None = None


class LoadRunner:
    """Runs loads of one target; versions live below ``root``, runs in ``ledger``."""

    def __init__(self, spark: SparkSession, source: DataFrame, target: LoadTarget, ledger: Ledger, root: str):
        self.spark = spark
        self.source = source
        self.target = target
        self.ledger = ledger
        self.root = root.rstrip("/")
        self._cleaned: DataFrame | None = None
        self.versions = TargetVersions(spark, target.table, ledger, self.root)

    def cleaned(self) -> DataFrame:
        """The source with the cleaning spec applied, built once per runner; each run adds
        its window filter on top, which Catalyst pushes through the projection into the scan."""
        if self._cleaned is None:
            self._cleaned = clean_with_flags(self.source, self.target.spec, ROW_CHECKS)
        return self._cleaned

    # -- target versions -------------------------------------------------------------
    def current(self) -> DataFrame:
        return self.versions.committed()[0]

    # -- one run ---------------------------------------------------------------------
    def run(self, now: datetime, load_type: str, spec_row: dict | None = None, run_key: int | None = None,
            forced_sdt: datetime | None = None, days: int | None = None,
            window: tuple[datetime, datetime] | None = None,
            prev_mark: datetime | None = None, mark_known: bool = False,
            cleaned: DataFrame | None = None) -> RunResult:
        """One run. ``window`` fixes [sdt, edt]; otherwise it comes from the spec and the
        ledger. ``prev_mark`` with ``mark_known`` passes a mark the caller already read,
        ``cleaned`` stored rows that the caller already cleaned."""
        now = utc(now)
        spec_row = dict(spec_row or {"target_table": self.target.table.name, "load_type": load_type})
        if window is not None:
            sdt, edt = utc(window[0]), utc(window[1])
            if not mark_known:
                prev_mark = self.ledger.mark(self.target.table.name)[1]
            effective_type = load_type
        else:
            w = self.ledger.window(spec_row, now, load_type=load_type,
                                   forced_sdt=utc(forced_sdt) if forced_sdt else None, days=days)
            if w.status == "no_start":
                raise ConfigError(f"no start date and no high-water mark for {self.target.table.name}")
            sdt, edt, prev_mark = w.sdt, w.edt, w.mark
            effective_type = "F" if w.status == "fallback_full" else load_type
            if w.status == "ahead":
                return RunResult(run_key or 0, "Skipped", sdt, edt, prev_mark=prev_mark)
        if run_key is None:
            run_key = self.ledger.next_run_key()
        elif self.ledger.is_complete(run_key):
            raise ConfigError(f"run {run_key} is complete; a new run needs a new key")
        self.ledger.open_run(run_key, effective_type, self.target.sources, self.target.table.name, sdt, edt, now)
        try:
            return self._load(run_key, now, sdt, edt, prev_mark, cleaned)
        except DataValidationError as exc:
            self.ledger.close_run(run_key, "Error", now, prev_max_date=prev_mark)
            return RunResult(run_key, "Error", sdt, edt, prev_mark=prev_mark, error=str(exc))
        except Exception:
            self.ledger.close_run(run_key, "Error", now, prev_max_date=prev_mark)
            raise

    def stage(self, run_key: int, sdt: datetime, edt: datetime, cleaned: DataFrame | None = None) -> DataFrame:
        """Extract, clean and transform the window, write it to the run's staging folder, read it back.

        Stored rows that are ``cleaned`` already and need no transformation are used where they are.
        """
        rows = self.cleaned() if cleaned is None else cleaned
        flagged = rows.where(window_predicate(self.target.change_columns, utc(sdt), utc(edt)))
        if cleaned is not None and self.target.transform is None:
            return flagged
        if self.target.transform is not None:
            flagged = self.target.transform(flagged)
        path = f"{self.root}/_staging/run={run_key}-{uuid.uuid4().hex[:8]}"
        flagged.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _load(self, run_key: int, now: datetime, sdt: datetime, edt: datetime,
              prev_mark: datetime | None, cleaned: DataFrame | None = None) -> RunResult:
        staged = self.stage(run_key, sdt, edt, cleaned)
        spec = self.target.spec
        # One aggregate job: count, clamped range, NULL change values and step failures.
        lo_lit, hi_lit = F.lit(utc(sdt)).cast("timestamp"), F.lit(utc(edt)).cast("timestamp")
        cols = self.target.change_columns
        n = F.count(F.lit(1))
        smallest = F.least(*[F.min(c) for c in cols]) if len(cols) > 1 else F.min(cols[0])
        largest = F.greatest(*[F.max(c) for c in cols]) if len(cols) > 1 else F.max(cols[0])
        any_null = F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNull()
        aggs = [n.alias("num_of_records"), F.count_if(any_null).alias("null_change_values"),
                F.unix_micros(F.when(n == 0, lo_lit).otherwise(F.greatest(smallest, lo_lit))).alias("lo"),
                F.unix_micros(F.when(n == 0, lo_lit).otherwise(F.least(largest, hi_lit))).alias("hi")]
        aggs += [F.count_if(F.col("failed_step") == s).alias(f"failed_{s}") for s in ROW_CHECKS]
        if spec.unique:
            aggs.append(surplus_rows(staged, spec.unique).alias("unique_surplus"))
        report = staged.agg(*aggs).first()
        check_row = report
        message = first_failure(check_row, spec)
        if message is None and report["null_change_values"]:
            message = f"{report['null_change_values']} rows have a NULL change column"
        rows = report["num_of_records"]
        lo, hi = from_micros(report["lo"]), from_micros(report["hi"])
        if message:
            self.ledger.close_run(run_key, "Error", now, prev_max_date=prev_mark)
            return RunResult(run_key, "Error", sdt, edt, rows, lo, hi, prev_mark, error=message)
        if rows == 0:
            self.ledger.close_run(run_key, "Complete", now, 0, prev_mark, sdt, sdt)
            return RunResult(run_key, "Complete", sdt, edt, 0, sdt, sdt, prev_mark)
        batch = staged.drop("failed_step", "failed_column", "failed_value")
        location, top_key = self.versions.merge(batch, rows, run_key, now)
        self.ledger.close_run(run_key, "Complete", now, rows, prev_mark, lo, hi, target_location=location,
                              target_max_key=top_key)
        return RunResult(run_key, "Complete", sdt, edt, rows, lo, hi, prev_mark, location)

    # -- series ----------------------------------------------------------------------
    def run_until(self, now: datetime, spec_row: dict, first_key: int | None = None) -> list[RunResult]:
        """Scheduled series: a full run from the configured start if there is no mark, then
        incremental runs while sdt < now; stops after a failed run or a repeated window."""
        now = utc(now)
        results: list[RunResult] = []
        last_window = None
        key = first_key
        while True:
            w = self.ledger.window(spec_row, now, load_type="I")
            if w.status in ("no_start", "ahead") or w.sdt >= now:
                break
            if last_window == (w.sdt, w.edt):
                break
            load_type = "F" if w.status == "fallback_full" else "I"
            result = self.run(now, load_type, spec_row, run_key=key, window=(w.sdt, w.edt),
                              prev_mark=w.mark, mark_known=True)
            results.append(result)
            last_window = (w.sdt, w.edt)
            if key is not None:
                key += 1
            if result.status != "Complete":
                break
        return results

    def _stage_windows(self, start: datetime, end: datetime, step: timedelta) -> DataFrame:
        """Clean all rows changed in [start, end] once and store them by window number.

        A row is stored with each window that holds one of its change values; a value on the
        border of two windows belongs to both.
        """
        first, last, length = (x // timedelta(microseconds=1) for x in (start - from_micros(0), end - from_micros(0), step))
        numbers = [F.expr(f"(unix_micros(`{c}`) - {first} - {border}) div {length}")
                   for c in self.target.change_columns for border in (0, 1)]
        inside = F.filter(F.array_distinct(F.array(*numbers)), lambda n: (n >= 0) & (n * length < last - first))
        rows = self.cleaned().where(window_predicate(self.target.change_columns, start, end)).withColumn(WINDOW_COLUMN, F.explode(inside))
        path = f"{self.root}/_staging/backfill-{uuid.uuid4().hex[:8]}"
        rows.hint("rebalance", WINDOW_COLUMN).write.partitionBy(WINDOW_COLUMN).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def backfill(self, start: datetime, end: datetime, step_days: int, now: datetime,
                 first_key: int | None = None) -> list[RunResult]:
        """Full loads of [s + i*d, min(e, s + (i+1)*d)] while s + i*d < e; an Error window
        does not stop later windows. The source is read and cleaned once for all of them."""
        start, end, step = utc(start), utc(end), timedelta(days=step_days)
        if start >= end:
            return []
        staged = self._stage_windows(start, end, step)
        results = []
        while start + len(results) * step < end:
            i = len(results)
            rows = staged.where(F.col(WINDOW_COLUMN) == i).drop(WINDOW_COLUMN)
            results.append(self.run(now, "F", run_key=None if first_key is None else first_key + i,
                                    window=(start + i * step, min(end, start + (i + 1) * step)), cleaned=rows))
        return results
