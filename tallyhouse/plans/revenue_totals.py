"""Revenue totals that follow the trade feed, with what each daily delivery changed.

A trade counts with its latest delivered version, and not at all once that is cancelled. Instead
of counting everything again, a run takes what its deliveries replaced out of the stored totals
and adds what replaced it. Pending deliveries are taken together, each with its own changes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.scd import with_previous
from tallyhouse.session import new_work_dir
from tallyhouse.sources.tables import read_table

MEASURES = {"trades": "long", "notional": "decimal(38,8)", "commission": "decimal(38,2)"}
_GROUP = "trade_date date, currency string"
_COUNTED = f"{_GROUP}, " + ", ".join(f"{m} {kind}" for m, kind in MEASURES.items())
_TRADES = f"trade_id long, ingested_at timestamp, counted struct<{_COUNTED}>"
_CHANGES = f"delivery_date date, {_COUNTED}, " + ", ".join(f"{m}_delta {kind}" for m, kind in MEASURES.items())


def counted_trades(feed: DataFrame) -> DataFrame:
    """The last version of each trade on each day of delivery, with what it adds to which total (NULL if cancelled)."""
    values = F.struct(F.to_date("executed_at").alias("trade_date"), "currency", F.lit(1).cast("long").alias("trades"),
                      (F.col("quantity") * F.col("price")).cast("decimal(38,8)").alias("notional"),
                      F.coalesce("commission", F.lit(0)).cast("decimal(38,2)").alias("commission"))
    rows = feed.select("trade_id", "ingested_at", F.to_date("ingested_at").alias("delivery_date"), F.when(F.col("status") != "CANCELLED", values).alias("counted"))
    return latest_per_key(rows, ["trade_id", "delivery_date"], ["ingested_at"])


class RevenueTotals:
    """Totals, the trades behind them and the changes of all deliveries, stored below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _read(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _runs(self) -> list:
        """The finished runs in order: the last delivery day and the folder of each."""
        return self._read(f"{self.folder}/runs", "last_day date, path string").orderBy("last_day").collect()

    def totals(self) -> DataFrame:
        """The totals after the last delivery."""
        runs = self._runs()
        return self._read(f"{runs[-1].path}/totals", _COUNTED) if runs else self.spark.createDataFrame([], _COUNTED)

    def changes(self) -> DataFrame:
        """For each delivery and each total that it changed: the new values and the differences."""
        paths = [f"{run.path}/changes" for run in self._runs()]
        return self.spark.read.schema(_CHANGES).parquet(*paths) if paths else self.spark.createDataFrame([], _CHANGES)

    def take(self, feed: DataFrame) -> None:
        """Apply the deliveries of ``feed`` that come after those already taken; others are left alone."""
        runs = self._runs()
        delivered = F.to_date("ingested_at")
        pending = feed.where(delivered > F.lit(runs[-1].last_day)) if runs else feed
        last_day = pending.agg(F.max(delivered)).first()[0]
        if last_day is None:
            return
        path = new_work_dir(self.spark, "revenue-totals")
        new = counted_trades(pending)
        old = self._read(f"{runs[-1].path}/trades", _TRADES) if runs else self.spark.createDataFrame([], _TRADES)
        touched = old.join(new.select("trade_id").distinct(), "trade_id", "left_semi").withColumn("delivery_date", F.lit(None).cast("date"))
        history = with_previous(touched.unionByName(new), "trade_id", "ingested_at", "counted", "replaced").where("delivery_date IS NOT NULL")
        moves = F.array(F.struct(F.lit(True).alias("added"), F.col("counted").alias("x")), F.struct(F.lit(False).alias("added"), F.col("replaced").alias("x")))
        moves = history.select("delivery_date", F.inline(moves)).where("x IS NOT NULL")
        deltas = moves.groupBy("delivery_date", "x.trade_date", "x.currency").agg(
            *(F.sum(F.when(F.col("added"), F.col(f"x.{m}")).otherwise(-F.col(f"x.{m}"))).cast(kind).alias(f"{m}_delta") for m, kind in MEASURES.items()))
        deltas = deltas.where(" OR ".join(f"{m}_delta != 0" for m in MEASURES))

        # The stored totals go in as a first change of their group, without a delivery.
        stored = self.totals().select(F.lit(None).cast("date").alias("delivery_date"), "trade_date", "currency", *(F.col(m).alias(f"{m}_delta") for m in MEASURES))
        so_far = Window.partitionBy("trade_date", "currency").orderBy(F.asc_nulls_first("delivery_date")).rowsBetween(Window.unboundedPreceding, 0)
        running = deltas.unionByName(stored).select("*", *(F.sum(f"{m}_delta").over(so_far).cast(kind).alias(m) for m, kind in MEASURES.items()))
        columns = [c.split()[0] for c in _CHANGES.split(", ")]
        running.select(*columns).write.parquet(f"{path}/running")
        running = self.spark.read.schema(_CHANGES).parquet(f"{path}/running")
        running.where("delivery_date IS NOT NULL").write.parquet(f"{path}/changes")
        latest = latest_per_key(running.withColumn("day", F.coalesce("delivery_date", F.lit("0001-01-01").cast("date"))), ["trade_date", "currency"], ["day"])
        latest.where("trades != 0").select("trade_date", "currency", *MEASURES).write.parquet(f"{path}/totals")
        latest_per_key(old.unionByName(new.select(*old.columns)), ["trade_id"], ["ingested_at"]).write.parquet(f"{path}/trades")
        # The run counts from here on; one that broke off before is simply done again.
        self.spark.createDataFrame([(last_day, path)], "last_day date, path string").coalesce(1).write.mode("append").parquet(f"{self.folder}/runs")


def agg_revenue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each daily delivery of trades changed in the revenue totals by trade date and currency."""
    totals = RevenueTotals(spark, new_work_dir(spark, "revenue"))
    totals.take(read_table(spark, data_dir, "share_trades"))
    return totals.changes()
