"""Trade feed jobs: upserts, the revenue fact, its reports and constraint checks.

Trades are resolved per trade_id to the latest delivery (a partial aggregate, safe with
hot keys), cancelled trades are dropped and codes are normalised. Commission is
converted to USD with an as-of lookup of the daily fixing: the fixings (small: days x
currencies) are expanded to one row per currency and day, so the lookup is an equi-join
on (currency, day) rather than a range join.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.errors import ConfigError, DataValidationError
from tallyhouse.functions import strip_whitespace
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.partitions import register_partitioned_table, replace_partitions
from tallyhouse.operators.merge import (
    TargetTable,
    assign_dense_keys,
    merge_upsert as upsert,
    merge_with_audit,
    require_valid_keys,
)
from tallyhouse.plans.ledger import ts_lit
from tallyhouse.session import new_work_dir
from tallyhouse.sources.catalog import switch_view
from tallyhouse.sources.tables import SHARE_TRADES_SCHEMA, read_table

TRADE_COLUMNS = tuple(f.name for f in SHARE_TRADES_SCHEMA.fields)
JULY_1 = datetime(2025, 7, 1, tzinfo=timezone.utc)
AUGUST_1 = datetime(2025, 8, 1, tzinfo=timezone.utc)

FACT_SCHEMA = T.StructType([
    T.StructField("trade_date", T.DateType()),
    T.StructField("account_ref", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("instrument_key", T.LongType()),
    T.StructField("trades", T.LongType()),
    T.StructField("quantity", T.DecimalType(38, 4)),
    T.StructField("notional", T.DecimalType(38, 8)),
    T.StructField("commission", T.DecimalType(38, 2)),
    T.StructField("commission_usd", T.DoubleType()),
])


def latest_delivery(trades: DataFrame) -> DataFrame:
    """Per trade_id, the delivery with the greatest ingested_at (ties are exact copies)."""
    return latest_per_key(trades, ["trade_id"], ["ingested_at"])


# Trade columns the revenue fact and its reports read.
FACT_INPUT_COLUMNS = ("trade_id", "account_ref", "symbol", "side", "quantity", "price", "commission",
                      "currency", "venue", "status", "executed_at", "ingested_at")


def resolve_trades(trades: DataFrame, columns=FACT_INPUT_COLUMNS) -> DataFrame:
    """Latest delivery per trade, cancelled trades dropped, codes trimmed and upper-cased.

    Only ``columns`` are carried through the per-trade aggregate, so the scan reads
    just those (the aggregate packs its columns into one struct, which Catalyst cannot
    prune afterwards).
    """
    return (latest_delivery(trades.select(*columns))
            .where(F.col("status") != "CANCELLED")
            .withColumns({c: F.upper(strip_whitespace(c)) for c in ("symbol", "account_ref", "side")})
            .withColumn("trade_date", F.to_date("executed_at")))


def daily_rates(fx: DataFrame, last_day: F.Column | None = None) -> DataFrame:
    """One row per (currency, day): the rate in force that day (latest earlier fixing).

    Repeated fixings of a day keep the latest published_at; NULL rates are ignored. Each
    fixing covers the days up to the next one; the last covers up to ``last_day``.
    """
    fixings = latest_per_key(fx.where(F.col("usd_per_unit").isNotNull()),
                             ["currency", "rate_date"], ["published_at"])
    w = Window.partitionBy("currency").orderBy("rate_date")
    nxt = F.lead("rate_date").over(w)
    until = F.coalesce(F.date_sub(nxt, 1), last_day if last_day is not None else F.col("rate_date"))
    return (fixings.select("currency", "rate_date", "usd_per_unit", until.alias("until"))
            .select("currency", "usd_per_unit",
                    F.explode(F.sequence("rate_date", F.greatest("until", "rate_date"))).alias("day")))


def with_commission_usd(resolved: DataFrame, fx: DataFrame) -> DataFrame:
    """Add commission_usd per trade: USD at 1, other currencies by the day's rate."""
    last_day = resolved.agg(F.max("trade_date")).first()[0]
    rates = daily_rates(fx, F.lit(last_day) if last_day is not None else None)
    joined = resolved.join(rates.withColumnRenamed("day", "trade_date"), ["currency", "trade_date"], "left")
    rate = F.when(F.col("currency") == "USD", F.lit(1.0)).otherwise(F.col("usd_per_unit"))
    return joined.withColumn("commission_usd", F.col("commission").cast("double") * rate).drop("usd_per_unit")


# -- upserts ---------------------------------------------------------------------------

def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "share_trades")


def _target_and_batch(spark: SparkSession, data_dir: str):
    trades = _trades(spark, data_dir)
    target = latest_delivery(trades.where(F.col("ingested_at") < ts_lit(JULY_1)))
    batch = latest_delivery(trades.where((F.col("ingested_at") >= ts_lit(JULY_1))
                                         & (F.col("ingested_at") < ts_lit(AUGUST_1))))
    return target, batch


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades up to July upserted with the July batch by trade_id; the merged version is written
    to a folder of its own and replaces the target in one step."""
    target, batch = _target_and_batch(spark, data_dir)
    work = new_work_dir(spark, "merge_upsert")
    target.write.parquet(f"{work}/v1")
    switch_view(spark, "merged_trades", f"{work}/v1")
    staged_path = f"{work}/staging"
    batch.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    require_valid_keys(staged, ["trade_id"])
    upsert(spark.table("merged_trades"), staged, ["trade_id"]).write.parquet(f"{work}/v2")
    switch_view(spark, "merged_trades", f"{work}/v2")
    return spark.table("merged_trades")


TRADES_TARGET = TargetTable(
    name="warehouse.share_trades",
    schema=T.StructType([T.StructField("etl_runs_key", T.LongType()), T.StructField("trade_key", T.LongType())]
                        + list(SHARE_TRADES_SCHEMA.fields)
                        + [T.StructField("created_at", T.TimestampType()),
                           T.StructField("modified_at", T.TimestampType())]),
    business_key=("trade_id",),
    surrogate_key="trade_key",
)


def merge_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 1 loads trades up to July at 2025-07-01; run 2 merges the July batch at
    2025-08-01, stamping run key and modified time and keeping keys and creation times."""
    target, batch = _target_and_batch(spark, data_dir)
    work = new_work_dir(spark, "merge_audit_columns")
    empty = TRADES_TARGET.empty(spark)
    staged1 = f"{work}/staging1"
    target.write.parquet(staged1)
    b1 = spark.read.parquet(staged1)
    merge_with_audit(empty, b1, TRADES_TARGET, 1, JULY_1).write.parquet(f"{work}/v1")
    staged2 = f"{work}/staging2"
    batch.write.parquet(staged2)
    b2 = spark.read.parquet(staged2)
    require_valid_keys(b2, ["trade_id"])
    merge_with_audit(spark.read.parquet(f"{work}/v1"), b2, TRADES_TARGET, 2, AUGUST_1).write.parquet(f"{work}/v2")
    return spark.read.parquet(f"{work}/v2")


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing hashes (created before July) numbered 1.. in text order; every other hash
    gets a new key above them."""
    tx = read_table(spark, data_dir, "chain_tx").where(F.col("tx_hash").isNotNull())
    existing_hashes = tx.where(F.col("source_created_at") < ts_lit(JULY_1)).select(
        F.col("tx_hash").alias("tax_hash")).distinct()
    existing = assign_dense_keys(existing_hashes, ["tax_hash"], "chain_transfers_key", 0)
    base_row = existing.agg(F.max("chain_transfers_key")).first()[0]
    fresh = (tx.select(F.col("tx_hash").alias("tax_hash")).distinct()
             .join(existing.select("tax_hash"), "tax_hash", "left_anti"))
    new_keys = assign_dense_keys(fresh, ["tax_hash"], "chain_transfers_key", int(base_row or 0))
    return existing.unionByName(new_keys)


# -- staging fact, fact, reports --------------------------------------------------------

GRAIN = ["trade_date", "account_ref", "symbol", "currency"]
# Columns the fact needs from each resolved trade (rejects keep them too).
FACT_COLUMNS = ("trade_id", "account_ref", "symbol", "side", "quantity", "price", "commission", "currency",
                "status", "executed_at", "ingested_at")


def grain_aggregate(trades: DataFrame, buy_sell: bool = False) -> list:
    aggs = [F.count(F.lit(1)).alias("trades")]
    if buy_sell:
        aggs += [
            F.sum(F.when(F.col("side") == "BUY", F.col("quantity")).otherwise(F.lit(0))).cast("decimal(38,4)").alias("buy_quantity"),
            F.sum(F.when(F.col("side") == "SELL", F.col("quantity")).otherwise(F.lit(0))).cast("decimal(38,4)").alias("sell_quantity"),
        ]
    else:
        aggs.append(F.sum("quantity").cast("decimal(38,4)").alias("quantity"))
    aggs += [
        F.sum(F.col("quantity") * F.col("price")).cast("decimal(38,8)").alias("notional"),
        F.sum("commission").cast("decimal(38,2)").alias("commission"),
    ]
    return aggs


def staging_fact_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved trades aggregated at (day, account, symbol, currency), staged and checked."""
    staged = (resolve_trades(_trades(spark, data_dir), FACT_COLUMNS)
              .groupBy(*GRAIN).agg(*grain_aggregate(None, buy_sell=True)))
    path = new_work_dir(spark, "staging_fact_grain") + "/staging"
    staged.write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    check = out.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(c) for c in GRAIN]))).alias("surplus"),
        F.count_if(F.col("trade_date").isNull() | F.col("account_ref").isNull() | F.col("symbol").isNull()).alias("nulls"),
    ).first()
    if check["surplus"] or check["nulls"]:
        raise DataValidationError(f"staging fact grain broken: {check['surplus']} repeated, {check['nulls']} NULL")
    return out


def instrument_keys(instruments: DataFrame) -> DataFrame:
    """The instrument dimension with a dense surrogate key per symbol."""
    return assign_dense_keys(instruments.select("symbol"), ["symbol"], "instrument_key", 0)


def build_fact(resolved_usd: DataFrame, instruments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fact rows, rejected orphan trades) from resolved trades with commission_usd."""
    dim = instrument_keys(instruments)
    flagged = resolved_usd.join(dim, "symbol", "left")
    rejects = (flagged.where(F.col("instrument_key").isNull()).drop("instrument_key")
               .withColumn("reason", F.lit("unknown symbol")))
    fact = (flagged.where(F.col("instrument_key").isNotNull())
            .groupBy(*GRAIN, "instrument_key")
            .agg(*grain_aggregate(None), F.sum("commission_usd").alias("commission_usd"))
            .select(*[f.name for f in FACT_SCHEMA.fields]))
    return fact, rejects


def write_fact(fact: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the fact partitioned by trade_date; with dynamic partition overwrite only the
    dates present in ``fact`` are replaced.

    Rows are rebalanced by date before the write: a date gets few files, and a very large one
    is written by several tasks.
    """
    fact.hint("rebalance", "trade_date").write.mode(mode).partitionBy("trade_date").parquet(path)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*[f.name for f in FACT_SCHEMA.fields])


def fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue fact with instrument keys and USD commission; orphans written to a reject
    table; fact written partitioned by trade date and read back."""
    work = new_work_dir(spark, "fact_load")
    # Latest date, rejects and fact all need the resolved trades: they are written once.
    resolve_trades(_trades(spark, data_dir), FACT_COLUMNS).write.parquet(f"{work}/resolved")
    resolved = with_commission_usd(spark.read.parquet(f"{work}/resolved"), read_table(spark, data_dir, "fx_rates"))
    fact, rejects = build_fact(resolved, read_table(spark, data_dir, "instruments"))
    rejects.write.parquet(f"{work}/rejects")
    write_fact(fact, f"{work}/fact")
    return read_fact(spark, f"{work}/fact")


def fact_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades in the feed against trades counted in the stored revenue fact: the totals of each
    trade date (symbol NULL), and every symbol of a date whose counts differ."""
    stored = fact_load(spark, data_dir).select("trade_date", "symbol", F.lit(0).alias("feed"), F.col("trades").alias("fact"))
    feed = resolve_trades(_trades(spark, data_dir), ("trade_id", "account_ref", "symbol", "side", "status", "executed_at", "ingested_at")) \
        .select("trade_date", "symbol", F.lit(1).alias("feed"), F.lit(0).alias("fact"))
    counts = feed.unionByName(stored).groupingSets([["trade_date", "symbol"], ["trade_date"]], "trade_date", "symbol").agg(
        F.sum("feed").alias("feed_trades"), F.sum("fact").alias("fact_trades"), F.grouping("symbol").alias("total"))
    return counts.where("total = 1 OR feed_trades != fact_trades").select("trade_date", "symbol", "feed_trades", "fact_trades")


FACT_TABLE = "warehouse.fact_share_revenue"


def register_fact_table(spark: SparkSession, name: str, location: str) -> None:
    """Register the date-partitioned fact folder as an external catalog table."""
    register_partitioned_table(spark, name, location)


def replace_fact_dates(spark: SparkSession, table: str, rebuilt: DataFrame, affected: DataFrame) -> None:
    """Replace the ``affected`` trade_date partitions of ``table`` with ``rebuilt`` rows;
    dates left without rows are dropped, other dates are untouched."""
    replace_partitions(spark, table, rebuilt, affected, "trade_date")


def fact_replace_dates(spark: SparkSession, data_dir: str,
                       cutoff: datetime = datetime(2025, 10, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Fact built from trades delivered before ``cutoff``; then only the trade dates touched
    by later deliveries are rebuilt from all trades and replaced partition by partition."""
    trades = _trades(spark, data_dir)
    fx = read_table(spark, data_dir, "fx_rates")
    instruments = read_table(spark, data_dir, "instruments")
    before = trades.where(F.col("ingested_at") < ts_lit(cutoff))
    work = new_work_dir(spark, "fact_replace_dates")
    initial, _ = build_fact(with_commission_usd(resolve_trades(before, FACT_COLUMNS), fx), instruments)
    write_fact(initial, f"{work}/fact")
    register_fact_table(spark, FACT_TABLE, f"{work}/fact")
    batch = trades.where(F.col("ingested_at") >= ts_lit(cutoff))
    # Dates of the batch rows and of earlier deliveries of the same trades.
    touched_ids = batch.select("trade_id").distinct()
    affected = (trades.join(touched_ids, "trade_id", "left_semi")
                .select(F.to_date("executed_at").alias("trade_date")).distinct())
    resolved_all = resolve_trades(trades, FACT_COLUMNS).join(affected, "trade_date", "left_semi")
    rebuilt, _ = build_fact(with_commission_usd(resolved_all, fx), instruments)
    replace_fact_dates(spark, FACT_TABLE, rebuilt, affected)
    return spark.table(FACT_TABLE).select(*[f.name for f in FACT_SCHEMA.fields])


REVENUE_VIEW = "revenue_daily_usd"


def revenue_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily USD revenue by sector and exchange, published as a named temporary view."""
    fact = fact_load(spark, data_dir)
    instruments = read_table(spark, data_dir, "instruments").select("symbol", "sector", "exchange_mic")
    view = (fact.join(instruments, "symbol")
            .groupBy("trade_date", "sector", "exchange_mic")
            .agg(F.sum("trades").cast("long").alias("trades"), F.sum("commission_usd").alias("revenue_usd"),
                 F.count_distinct("account_ref").alias("accounts")))
    view.createOrReplaceTempView(REVENUE_VIEW)
    return spark.table(REVENUE_VIEW)


def agg_cumulative_revenue(spark: SparkSession, data_dir: str,
                           first_day: str = "2025-01-01", last_day: str = "2025-12-31") -> DataFrame:
    """Daily and running USD commission per trading venue for every day of the range,
    days without revenue included."""
    needed = ("trade_id", "venue", "commission", "currency", "status", "executed_at", "ingested_at",
              "symbol", "account_ref", "side")
    resolved = with_commission_usd(resolve_trades(_trades(spark, data_dir), needed),
                                   read_table(spark, data_dir, "fx_rates"))
    sourced = resolved.withColumn("source", F.coalesce(F.upper(strip_whitespace("venue")), F.lit("UNKNOWN")))
    lo, hi = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    daily = (sourced.where(F.col("trade_date").between(lo, hi))
             .groupBy("source", F.col("trade_date").alias("day"))
             .agg(F.sum("commission_usd").alias("usd")))
    calendar = (sourced.select("source").distinct()
                .select("source", F.explode(F.sequence(lo, hi)).alias("day")))
    w = Window.partitionBy("source").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (calendar.join(daily, ["source", "day"], "left")
            .withColumn("daily_usd", F.coalesce(F.col("usd"), F.lit(0.0)))
            .withColumn("cumulative_usd", F.sum("daily_usd").over(w))
            .select("day", "source", "daily_usd", "cumulative_usd"))


# -- constraints and value rules ---------------------------------------------------------

def validate_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of five declared constraints on the trade feed, SQL NULL rules, from one
    aggregate over the feed joined to the known symbols."""
    trades = _trades(spark, data_dir)
    symbols = (read_table(spark, data_dir, "instruments").select("symbol")
                              .distinct().withColumn("__known", F.lit(True)))
    t = trades.join(symbols, "symbol", "left")
    key_null = F.col("trade_id").isNull() | F.col("ingested_at").isNull()
    row = t.agg(
        F.count_if(key_null).alias("pk_null"),
        F.count_if(~key_null).alias("pk_rows"),
        F.count_distinct(F.when(~key_null, F.struct("trade_id", "ingested_at"))).alias("pk_distinct"),
        F.count_if(F.col("symbol").isNull()).alias("nn_symbol"),
        F.count_if(F.col("symbol").isNotNull() & F.col("__known").isNull()).alias("fk_symbol"),
        F.count_if(F.col("quantity") <= 0).alias("ck_quantity"),
        F.count_if(F.col("commission") < 0).alias("ck_commission"),
    )
    counts = row.select(
        (F.col("pk_null") + F.col("pk_rows") - F.col("pk_distinct")).alias("c1"),
        F.col("nn_symbol").alias("c2"), F.col("fk_symbol").alias("c3"),
        F.col("ck_quantity").alias("c4"), F.col("ck_commission").alias("c5"))
    return counts.selectExpr(
        "stack(5, 1, 'pk_trade', c1, 2, 'nn_symbol', c2, 3, 'fk_symbol', c3, "
        "4, 'ck_quantity', c4, 5, 'ck_commission', c5) as (ordinal, constraint_name, violations)"
    ).select(F.col("ordinal").cast("int"), "constraint_name", F.col("violations").cast("long"),
             (F.col("violations") == 0).alias("passed"))


def dq_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade symbols with no instrument (exact text), with their row count and first trade."""
    trades = _trades(spark, data_dir).where(F.col("symbol").isNotNull())
    parents = read_table(spark, data_dir, "instruments").select("symbol").distinct()
    return (trades.join(parents, "symbol", "left_anti")
            .groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"),
                                   F.min("executed_at").alias("first_executed_at")))


# Value rules of the trade feed: (column, rule text for messages, condition that passes).
def _value_rules():
    return [
        ("quantity", (F.col("quantity") > 0) & (F.col("quantity") < 1_000_000)),
        ("price", F.col("price") > 0),
        ("side", F.col("side").isin("BUY", "SELL")),
        ("currency", F.col("currency").rlike("^[A-Z]{3}$")),
        ("symbol", F.col("symbol").rlike("^[A-Z]{1,6}$")),
        ("account_ref", F.col("account_ref").rlike("^ACC-[0-9]{9}$")),
        ("status", F.col("status").isin("FILLED", "PARTIAL", "CANCELLED", "CORRECTED")),
    ]


def dq_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each value rule, over non-NULL values, from one aggregate pass."""
    trades = _trades(spark, data_dir)
    rules = _value_rules()
    aggs = []
    for i, (col, ok) in enumerate(rules):
        aggs.append(F.count_if(F.col(col).isNotNull()).alias(f"k{i}"))
        aggs.append(F.count_if(F.col(col).isNotNull() & ~ok).alias(f"v{i}"))
    row = trades.agg(*aggs)
    stack = ", ".join(f"{i + 1}, '{col}', k{i}, v{i}" for i, (col, _) in enumerate(rules))
    return row.selectExpr(f"stack({len(rules)}, {stack}) as (ordinal, column_name, checked, violations)").select(
        F.col("ordinal").cast("int"), "column_name", F.col("checked").cast("long"),
        F.col("violations").cast("long"), (F.col("violations") == 0).alias("passed"))


def relocate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """share_trades stored as staging.share_trades, then moved to finance.trades_raw.

    The move is a catalog operation only: the new name is registered over the same files
    and the old name dropped (an external table, so its files stay), so it costs the
    same at any table size.
    """
    work = new_work_dir(spark, "relocate_table")
    location = f"{work}/share_trades"
    _trades(spark, data_dir).write.parquet(location)
    for db in ("staging", "finance"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{work}/{db}.db'")
    # Names that an earlier call registered; both tables are external, so no file goes.
    spark.sql("DROP TABLE IF EXISTS staging.share_trades")
    spark.sql("DROP TABLE IF EXISTS finance.trades_raw")
    spark.catalog.createTable("staging.share_trades", path=location, source="parquet")
    move_table(spark, "staging.share_trades", "finance.trades_raw")
    return spark.table("finance.trades_raw")


def move_table(spark: SparkSession, old: str, new: str) -> None:
    """Rename a table, or move it to another schema with its rows, and drop the old name.

    An external table keeps its files and only changes its registration; a managed table is
    copied, because dropping it deletes them. A name that is taken is an error.
    """
    if spark.catalog.tableExists(new):
        raise ConfigError(f"{new} exists already")
    old_db, new_db = old.split(".")[0], new.split(".")[0]
    if old_db == new_db:
        spark.sql(f"ALTER TABLE {old} RENAME TO {new}")
        return
    detail = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {old}").collect()}
    partitions = [c.name for c in spark.catalog.listColumns(old) if c.isPartition]
    if detail["Type"] == "MANAGED":
        writer = spark.table(old).write.format(detail["Provider"])
        (writer.partitionBy(*partitions) if partitions else writer).saveAsTable(new)
    else:
        spark.catalog.createTable(new, path=detail["Location"], source=detail["Provider"])
        if partitions:
            spark.catalog.recoverPartitions(new)
    spark.sql(f"DROP TABLE {old}")
