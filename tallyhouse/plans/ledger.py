"""The run ledger, high-water marks and load windows.

The ledger is an append-only Parquet folder of run events over an optional read-only
history (for example an existing ledger table). A run's current state is its latest
event, so opening and closing a run are both appends: no in-place update is needed, and
a crash between two appends leaves a consistent, if unfinished, ledger.

High-water mark: ``data_max_date`` of the target's Complete run with the highest run key.
It is deliberately not ``max(data_max_date)``: a later backfill may rewind it.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tallyhouse.errors import ConfigError
from tallyhouse.sources.tables import LEDGER_SCHEMA

DEFAULT_DAYS = 365
LEDGER_COLUMNS = tuple(f.name for f in LEDGER_SCHEMA.fields)
# Extra event columns kept beside the ledger's own: where a committed target version
# lives, and the order of events.
EVENT_SCHEMA = T.StructType(list(LEDGER_SCHEMA.fields) + [
    T.StructField("target_location", T.StringType()),
    T.StructField("target_max_key", T.LongType()),
    T.StructField("event_seq", T.LongType()),
])


def utc(value: datetime | str) -> datetime:
    """A timezone-aware UTC datetime from a datetime (naive means UTC) or ISO text."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def from_micros(micros: int | None) -> datetime | None:
    """UTC datetime from epoch microseconds (collected with ``unix_micros``)."""
    if micros is None:
        return None
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=int(micros))


def ts_lit(value: datetime | None) -> Column:
    return F.lit(utc(value) if value is not None else None).cast("timestamp")


def date_start_utc(c: Column) -> Column:
    """00:00 UTC of a date column, independent of the session time zone."""
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.lit(0), F.lit(0),
                            F.lit(0).cast("decimal(8,6)"), F.lit("UTC"))


def plus_days(ts: Column, days: Column) -> Column:
    return ts + F.make_dt_interval(days=days)


def high_water_mark(runs: DataFrame) -> DataFrame:
    """Per target with a Complete run: the highest Complete run key and its data_max_date."""
    return (runs.where(F.col("status") == "Complete")
            .groupBy("target_table")
            .agg(F.max("etl_runs_key").alias("etl_runs_key"),
                 F.max_by("data_max_date", "etl_runs_key").alias("mark")))


def _spec_days(specs: DataFrame) -> Column:
    return F.coalesce(F.col("max_days_to_load"), F.lit(DEFAULT_DAYS))


def full_windows(specs: DataFrame, runs: DataFrame) -> DataFrame:
    """Full-mode window per spec row: forced date (00:00 UTC) or else the mark, plus N
    days, never capped at now. Status 'no_start' when there is neither."""
    marks = high_water_mark(runs).select("target_table", "mark")
    joined = specs.join(marks, "target_table", "left")
    sdt = F.coalesce(date_start_utc(F.col("forced_sdt")), F.col("mark"))
    return joined.select(
        "target_table",
        sdt.alias("sdt"),
        plus_days(sdt, _spec_days(specs)).alias("edt"),
        F.when(sdt.isNull(), F.lit("no_start")).otherwise(F.lit("ok")).alias("status"),
    )


def incremental_windows(specs: DataFrame, runs: DataFrame, now: datetime) -> DataFrame:
    """Incremental window per spec row.

    With a mark: sdt = mark (+1 day if increment_sdt), edt = min(now, sdt + N days),
    status 'ok' or 'ahead' when sdt > edt. Without one: the full-mode window from the
    forced date ('fallback_full'), else 'no_start'.
    """
    marks = high_water_mark(runs).select("target_table", "mark")
    joined = specs.join(marks, "target_table", "left")
    days = _spec_days(specs)
    now_col = ts_lit(now)
    inc_sdt = F.when(F.coalesce(F.col("increment_sdt"), F.lit(False)),
                     plus_days(F.col("mark"), F.lit(1))).otherwise(F.col("mark"))
    inc_edt = F.least(now_col, plus_days(inc_sdt, days))
    forced = date_start_utc(F.col("forced_sdt"))
    has_mark = F.col("mark").isNotNull()
    sdt = F.when(has_mark, inc_sdt).otherwise(forced)
    edt = F.when(has_mark, inc_edt).otherwise(plus_days(forced, days))
    status = (F.when(has_mark & (inc_sdt > inc_edt), F.lit("ahead"))
              .when(has_mark, F.lit("ok"))
              .when(forced.isNotNull(), F.lit("fallback_full"))
              .otherwise(F.lit("no_start")))
    return joined.select("target_table", sdt.alias("sdt"), edt.alias("edt"), status.alias("status"))


def load_windows(specs: DataFrame, runs: DataFrame, now: datetime) -> DataFrame:
    """Each spec row's window by its own load_type, with its spec columns carried along."""
    full = full_windows(specs.where(F.col("load_type") == "F"), runs)
    inc = incremental_windows(specs.where(F.col("load_type") == "I"), runs, now)
    windows = full.unionByName(inc)
    return specs.join(windows, "target_table")


@dataclass(frozen=True)
class Window_:
    """One concrete load window and how it was obtained."""

    sdt: datetime | None
    edt: datetime | None
    status: str
    mark: datetime | None


class Newest(NamedTuple):
    """The newest Complete run of a target, and the newest of those that wrote a version."""

    run_key: int | None
    mark: datetime | None
    version_key: int | None
    location: str | None
    max_key: int


class Ledger:
    """Append-only run ledger stored at ``path`` over an optional read-only ``history``.

    A ledger has one writer at a time, so this object remembers what it read and wrote.
    """

    def __init__(self, spark: SparkSession, path: str, history: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.history = history
        self._last_seq = 0
        # Rows this writer opened, so closing them needs no ledger read.
        self._opened: dict[int, tuple] = {}
        self._known: dict[str, Newest] = {}
        self._top: int | None = None

    def _events(self) -> DataFrame:
        parts = []
        if self.history is not None:
            parts.append(self.history.select(
                *[F.col(c).cast(LEDGER_SCHEMA[c].dataType) for c in LEDGER_COLUMNS],
                F.lit(None).cast("string").alias("target_location"),
                F.lit(None).cast("long").alias("target_max_key"),
                F.lit(0).cast("long").alias("event_seq")))
        try:
            parts.append(self.spark.read.schema(EVENT_SCHEMA).parquet(self.path))
        except AnalysisException:
            pass
        if not parts:
            return self.spark.createDataFrame([], EVENT_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def events(self) -> DataFrame:
        return self._events()

    def state(self, with_location: bool = False) -> DataFrame:
        """Current state of every run: its latest event."""
        cols = list(LEDGER_COLUMNS) + (["target_location", "target_max_key"] if with_location else [])
        latest = (self._events().groupBy("etl_runs_key")
                  .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), "event_seq").alias("r")))
        return latest.select("r.*")

    def append(self, rows: DataFrame) -> None:
        """Append event rows (ledger columns; location optional) as one committed write."""
        # Event order: wall-clock microseconds, kept strictly increasing for this writer even
        # if the clock steps back (one writer per ledger).
        self._known, self._top = {}, None
        seq = max(time.time_ns() // 1000, self._last_seq + 1)
        self._last_seq = seq
        cols = []
        for f in EVENT_SCHEMA.fields:
            if f.name == "event_seq":
                cols.append(F.lit(seq).cast("long").alias(f.name))
            elif f.name in rows.columns:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        rows.select(*cols).coalesce(1).write.mode("append").parquet(self.path)

    def _top_key(self) -> int:
        if self._top is None:
            self._top = int(self._events().agg(F.max("etl_runs_key")).first()[0] or 0)
        return self._top

    def next_run_key(self) -> int:
        return self._top_key() + 1

    def is_complete(self, run_key: int) -> bool:
        """Whether a run with this key has been committed."""
        return run_key <= self._top_key() and not self.state().where(
            (F.col("etl_runs_key") == run_key) & (F.col("status") == "Complete")).isEmpty()

    def _newest(self, target_table: str) -> Newest:
        """What the target's Complete runs leave, read once and then followed as runs close."""
        if target_table not in self._known:
            done = self.state(with_location=True).where((F.col("target_table") == target_table) & (F.col("status") == "Complete"))
            stored = F.when(F.col("target_location").isNotNull(), F.col("etl_runs_key"))
            row = done.agg(F.max("etl_runs_key"), F.max_by(F.unix_micros("data_max_date"), "etl_runs_key"),
                           F.max(stored), F.max_by("target_location", stored), F.max_by("target_max_key", stored)).first()
            self._known[target_table] = Newest(row[0], from_micros(row[1]), row[2], row[3], int(row[4] or 0))
        return self._known[target_table]

    def mark(self, target_table: str) -> tuple[int | None, datetime | None]:
        """(key, data_max_date) of the target's Complete run with the highest key."""
        newest = self._newest(target_table)
        return newest.run_key, newest.mark

    def committed(self, target_table: str) -> tuple[str | None, int]:
        """(location, largest surrogate key) of the target's committed version."""
        newest = self._newest(target_table)
        return newest.location, newest.max_key

    def open_run(self, run_key: int, load_type: str, sources: str, target_table: str,
                 sdt: datetime, edt: datetime, now: datetime, script_version: str = "1.0.0",
                 environment: str = "production", target_database: str = "dwh") -> None:
        values = (run_key, load_type, sources, script_version, environment, target_database, target_table,
                  "In Progress", utc(sdt), utc(edt), utc(now), utc(now), None, None, None, None, None, utc(now))
        known, top = self._known, self._top_key()
        self.append(self.spark.createDataFrame([values], LEDGER_SCHEMA))
        self._opened[run_key] = values
        self._top = max(top, run_key)
        # A run that is opened again no longer counts as complete.
        self._known = {t: n for t, n in known.items() if run_key not in (n.run_key, n.version_key)}

    def close_run(self, run_key: int, status: str, now: datetime, num_of_records: int | None = None,
                  prev_max_date: datetime | None = None, data_min_date: datetime | None = None,
                  data_max_date: datetime | None = None, target_location: str | None = None,
                  target_max_key: int | None = None) -> None:
        known, top = self._known, self._top
        values = self._opened.pop(run_key, None)
        if values is not None:
            opened = self.spark.createDataFrame([values], LEDGER_SCHEMA)
        else:
            opened = self.state().where(F.col("etl_runs_key") == run_key)
        closed = opened.select(
            *[c for c in LEDGER_COLUMNS if c not in {
                "status", "num_of_records", "prev_max_date", "data_min_date", "data_max_date",
                "script_execution_end_time", "modified_at"}],
            F.lit(status).alias("status"),
            F.lit(num_of_records).cast("long").alias("num_of_records"),
            ts_lit(prev_max_date).alias("prev_max_date"),
            ts_lit(data_min_date).alias("data_min_date"),
            ts_lit(data_max_date).alias("data_max_date"),
            ts_lit(now).alias("script_execution_end_time"),
            ts_lit(now).alias("modified_at"),
            F.lit(target_location).cast("string").alias("target_location"),
            F.lit(target_max_key).cast("long").alias("target_max_key"),
        )
        self.append(closed)
        if values is None:
            return
        self._known, self._top = known, top
        target = values[LEDGER_SCHEMA.fieldNames().index("target_table")]
        newest = known.get(target)
        if newest is None or status != "Complete":
            return
        if run_key >= (newest.run_key or 0):
            newest = newest._replace(run_key=run_key, mark=utc(data_max_date) if data_max_date else None)
        if target_location is not None and run_key >= (newest.version_key or 0):
            newest = newest._replace(version_key=run_key, location=target_location, max_key=int(target_max_key or 0))
        known[target] = newest

    def window(self, spec_row: dict, now: datetime, load_type: str | None = None,
               forced_sdt: datetime | None = None, days: int | None = None) -> Window_:
        """The window of one target, computed on the driver from its spec and mark."""
        load_type = load_type or spec_row["load_type"]
        days = days if days is not None else (spec_row.get("max_days_to_load") or DEFAULT_DAYS)
        _, mark = self.mark(spec_row["target_table"])
        forced = forced_sdt
        if forced is None and spec_row.get("forced_sdt") is not None:
            d = spec_row["forced_sdt"]
            forced = datetime(d.year, d.month, d.day, tzinfo=timezone.utc)
        if load_type == "F":
            sdt = forced or mark
            if sdt is None:
                return Window_(None, None, "no_start", mark)
            return Window_(sdt, sdt + timedelta(days=days), "ok", mark)
        if load_type != "I":
            raise ConfigError(f"unknown load type {load_type!r}")
        if mark is None:
            if forced is None:
                return Window_(None, None, "no_start", mark)
            return Window_(forced, forced + timedelta(days=days), "fallback_full", mark)
        sdt = mark + timedelta(days=1) if spec_row.get("increment_sdt") else mark
        edt = min(utc(now), sdt + timedelta(days=days))
        return Window_(sdt, edt, "ahead" if sdt > edt else "ok", mark)
