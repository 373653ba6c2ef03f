"""Transaction analytics: sliding-window volume, dimensional rollups, month-over-month
deltas and approximate dashboard aggregates over the whole transaction table."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import normalize_key
from tallyhouse.sources.tables import read_table

# Amount bucket exponents: 'e<k>' with k = floor(log10(amount)) clamped to this range.
BUCKET_MIN_EXP, BUCKET_MAX_EXP = -6, 4


def distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """chain_tx with exact repeated deliveries (same id) counted once."""
    return read_table(spark, data_dir, "chain_tx").dropDuplicates(["id"])


def contract_of(c: str = "contract_addr_x") -> Column:
    return F.coalesce(F.lower(F.col(c)), F.lit("plain"))


def amount_bucket(c: str = "eth_amt_001") -> Column:
    """'null', 'zero', or 'e<k>' for the decade of the amount, decided by exact decimal
    comparisons (10^k <= amount) rather than a floating point logarithm."""
    amount = F.col(c)
    k = F.lit(BUCKET_MIN_EXP)
    for j in range(BUCKET_MIN_EXP + 1, BUCKET_MAX_EXP + 1):
        k = k + F.when(amount >= F.lit(10 ** j if j >= 0 else f"1e{j}").cast("decimal(38,18)"), 1).otherwise(0)
    return (F.when(amount.isNull(), F.lit("null"))
            .when(amount == 0, F.lit("zero"))
            .otherwise(F.concat(F.lit("e"), k.cast("string"))))


def agg_time_window(spark: SparkSession, data_dir: str, length: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Transactions, amount and distinct senders per sliding window of confirmation time."""
    tx = distinct_transactions(spark, data_dir).where(F.col("confirmed_at").isNotNull())
    return (tx.select(F.window("confirmed_at", length, slide).alias("w"), "eth_amt_001",
                      normalize_key("sender_address").alias("sender"))
            .groupBy("w")
            .agg(F.count(F.lit(1)).alias("tx"),
                 F.coalesce(F.sum("eth_amt_001"), F.lit(0).cast("decimal(38,18)")).cast("decimal(38,18)").alias("amount"),
                 F.count_distinct("sender").alias("senders"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "tx", "amount", "senders"))


def agg_dimensional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and amounts by contract and amount bucket, with per-contract subtotals and
    a grand total (a rollup: one aggregation, partial aggregation map-side)."""
    tx = distinct_transactions(spark, data_dir).select(
        contract_of().alias("contract"), amount_bucket().alias("bucket"), "eth_amt_001")
    return (tx.rollup("contract", "bucket")
            .agg(F.count(F.lit(1)).alias("tx"), F.sum("eth_amt_001").cast("decimal(38,18)").alias("amount"),
                 F.grouping_id().alias("gid"))
            .select((F.lit(2) - F.when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(0))
                    .cast("int").alias("level"),
                    "contract", "bucket", "tx", "amount"))


def agg_delta(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Month-over-month change of each sender's count and amount.

    Months with no rows directly after an active month are included with zeros. The
    previous month is found with an equi-join on (sender, month - 1 month) over the
    monthly totals, so no per-sender window is needed.
    """
    tx = (distinct_transactions(spark, data_dir)
          .select(normalize_key("sender_address").alias("sender"),
                  F.to_date(F.date_trunc("month", "source_created_at")).alias("month"), "eth_amt_001")
          .where(F.col("sender").isNotNull() & (F.year("month") == year)))
    monthly = tx.groupBy("sender", "month").agg(
        F.count(F.lit(1)).alias("tx"),
        F.sum(F.coalesce("eth_amt_001", F.lit(0).cast("decimal(38,18)"))).cast("decimal(38,18)").alias("amount"))
    following = (monthly.select("sender", F.add_months("month", 1).alias("month"))
                 .where(F.year("month") == year))
    months = monthly.select("sender", "month").unionByName(following).distinct()
    prev = monthly.select("sender", F.add_months("month", 1).alias("month"),
                          F.col("tx").alias("prev_tx"), F.col("amount").alias("prev_amount"))
    zero = F.lit(0).cast("decimal(38,18)")
    first_month = F.to_date(F.lit(f"{year}-01-01"))
    out = (months.join(monthly, ["sender", "month"], "left").join(prev, ["sender", "month"], "left")
           .select("sender", "month",
                   F.coalesce("tx", F.lit(0)).cast("long").alias("tx"),
                   F.coalesce("amount", zero).cast("decimal(38,18)").alias("amount"),
                   F.coalesce("prev_tx", F.lit(0)).alias("prev_tx"),
                   F.coalesce("prev_amount", zero).alias("prev_amount")))
    return out.select(
        "sender", "month", "tx", "amount",
        F.when(F.col("month") != first_month, F.col("tx") - F.col("prev_tx")).cast("long").alias("tx_delta"),
        # decimal(37,18) operands keep the difference at scale 18 (no precision-loss rounding).
        F.when(F.col("month") != first_month,
               F.col("amount").cast("decimal(37,18)") - F.col("prev_amount").cast("decimal(37,18)"))
        .cast("decimal(38,18)").alias("amount_delta"))


def approx_distinct_senders(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact transactions and HyperLogLog distinct senders per (day, contract).

    Most groups are small. Their sketches hold only the values seen, and grow to the full size
    that ``rsd`` asks for only in groups with many senders.
    """
    tx = distinct_transactions(spark, data_dir).select(
        F.to_date("source_created_at").alias("day"), contract_of().alias("contract"),
        normalize_key("sender_address").alias("sender"))
    # A sketch of 2^k registers has a relative error of 1.04 / sqrt(2^k).
    k = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    return tx.groupBy("day", "contract").agg(
        F.count(F.lit(1)).alias("tx"), F.hll_sketch_estimate(F.hll_sketch_agg("sender", k)).alias("senders_est"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the amount per contract."""
    tx = (distinct_transactions(spark, data_dir).where(F.col("eth_amt_001").isNotNull())
          .select(contract_of().alias("contract"), F.col("eth_amt_001").cast("double").alias("amount")))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (tx.groupBy("contract").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("contract", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
