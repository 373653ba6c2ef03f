"""Partition-level replacement of a date-partitioned table registered in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import new_work_dir


def register_partitioned_table(spark: SparkSession, name: str, location: str) -> None:
    """Register a partitioned Parquet folder as an external catalog table (files stay owned
    by the folder; dropping the table or a partition never deletes them)."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def replace_partitions(spark: SparkSession, table: str, rebuilt: DataFrame, affected: DataFrame,
                       partition_column: str) -> None:
    """Replace the ``affected`` partitions of ``table`` with the ``rebuilt`` rows.

    Partitions present in ``rebuilt`` are overwritten with dynamic partition overwrite;
    an affected partition left without rows is dropped from the table. Other partitions
    are untouched, and replaying the same replacement changes nothing.
    """
    columns = [f.name for f in spark.table(table).schema.fields]
    # Written once: both the replacement and the search for emptied partitions read these rows.
    staged = new_work_dir(spark, "rebuilt-partitions")
    rebuilt.select(*columns).write.parquet(staged)
    rebuilt = spark.read.schema(rebuilt.select(*columns).schema).parquet(staged)
    rebuilt.hint("rebalance", partition_column).write.insertInto(table, overwrite=True)
    # One row per affected partition value: bounded by the calendar, safe to collect.
    emptied = affected.join(rebuilt.select(partition_column).distinct(), partition_column, "left_anti").collect()
    for row in emptied:
        value = row[partition_column]
        literal = f"DATE'{value.isoformat()}'" if hasattr(value, "isoformat") else repr(value)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition_column} = {literal})")
