"""Find the records that differ between two tables, comparing in full only where checksums disagree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


def bucket_checksums(table: DataFrame, key: str, columns: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """Rows and a checksum of the compared columns for each bucket of keys, whatever the row order.

    Each column goes in with a mark of whether it is NULL, so that moving a NULL changes the sum.
    """
    record = F.xxhash64(key, *columns, *(F.isnull(c) for c in columns))
    return table.groupBy(F.pmod(F.xxhash64(key), F.lit(buckets)).alias("bucket")).agg(
        F.count("*").alias("rows"), F.sum(record.cast("decimal(38,0)")).alias("checksum"))


def record_differences(source: DataFrame, target: DataFrame, key: str, columns: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """One row per differing value of records with the same ``key``, and per record on one side only.

    Columns: the key, ``finding`` ('missing' in the target, 'extra' there, or 'changed'),
    ``column_name``, ``source_value`` and ``target_value`` as text. Values are compared exactly, NULL
    equals only NULL. Both sides must hold a key once. Only rows in buckets whose checksums
    disagree are joined, so that equal tables cost one small aggregate each.
    """
    sums = [bucket_checksums(side, key, columns, buckets) for side in (source, target)]
    # At most two rows for each bucket.
    odd = F.broadcast(sums[0].unionByName(sums[1]).groupBy("bucket", "rows", "checksum").count().where("count = 1").select("bucket").distinct())

    def suspects(table: DataFrame, name: str) -> DataFrame:
        rows = table.select(F.col(key).alias(f"{name}_key"), F.struct(*(F.col(c).cast("string").alias(c) for c in columns)).alias(name))
        return rows.withColumn("bucket", F.pmod(F.xxhash64(f"{name}_key"), F.lit(buckets))).join(odd, "bucket", "left_semi").drop("bucket")

    both = suspects(source, "source").join(suspects(target, "target"), F.col("source_key").eqNullSafe(F.col("target_key")), "full")
    finding = F.when(F.col("target").isNull(), "missing").when(F.col("source").isNull(), "extra").otherwise("changed")
    nothing = F.lit(None).cast("string")
    alone = F.array(F.struct(nothing.alias("column_name"), nothing.alias("source_value"), nothing.alias("target_value")))
    changed = F.filter(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col("source")[c].alias("source_value"), F.col("target")[c].alias("target_value"))
                                 for c in columns)), lambda x: ~x["source_value"].eqNullSafe(x["target_value"]))
    return both.select(F.coalesce("source_key", "target_key").alias(key), finding.alias("finding"),
                       F.inline(F.when(finding == "changed", changed).otherwise(alone)))
