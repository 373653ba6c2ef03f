"""Versions of a partitioned target, each a table of the catalog.

All versions of a target share one folder, partitioned by the target's partition column and by
the write that made the rows. A load appends the partitions it rebuilt and creates a table that
lists them and, for all others, those of the version before. Nothing that a reader may hold is
changed, and the cost of a load follows the partitions it touches. Which version is current is
up to the caller. Sessions that share a metastore see the same versions.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.operators.merge import TargetTable
from tallyhouse.sources.catalog import ensure_table

WRITE_COLUMN = "written_by"
NO_VALUE = "none"


def partition_value(table: TargetTable) -> Column:
    """The partition of a target row; rows without a value share one of their own."""
    return F.coalesce(F.expr(table.partition_by[1]).cast("string"), F.lit(NO_VALUE))


def read_version(spark: SparkSession, table: TargetTable, version: str, only: set[str] | None = None) -> DataFrame:
    """The rows of a version, or of some of its partitions, in the target's column order."""
    rows = spark.table(version)
    if only is not None:
        rows = rows.where(F.col(table.partition_by[0]).isin(*only))
    return rows.select(*table.schema.fieldNames())


def write_version(spark: SparkSession, table: TargetTable, root: str, previous: str | None, rebuilt: DataFrame,
                  touched: set[str], run_key: int) -> str:
    """Create the version in which ``rebuilt`` replaces the ``touched`` partitions; returns its table name."""
    column = table.partition_by[0]
    write = f"{run_key}-{uuid.uuid4().hex[:8]}"
    # Rebalanced by partition, so that a large one is written by several tasks.
    rebuilt.withColumn(column, partition_value(table)).withColumn(WRITE_COLUMN, F.lit(write)).hint("rebalance", column) \
        .write.mode("append").partitionBy(column, WRITE_COLUMN).parquet(f"{root}/data")

    parts = [(value, write) for value in touched]
    if previous is not None:
        for row in spark.sql(f"SHOW PARTITIONS {previous}").collect():
            value, writer = (unquote(part.split("=", 1)[1]) for part in row[0].split("/"))
            if value not in touched:
                parts.append((value, writer))
    version = f"{table.name}_v{write.replace('-', '_')}"
    schema = T.StructType([*table.schema.fields, T.StructField(column, T.StringType()), T.StructField(WRITE_COLUMN, T.StringType())])
    ensure_table(spark, version, schema, f"{root}/data", partition_by=(column, WRITE_COLUMN))
    listed = " ".join(f"PARTITION ({column} = '{value}', {WRITE_COLUMN} = '{writer}')" for value, writer in sorted(parts))
    spark.sql(f"ALTER TABLE {version} ADD {listed}")
    return version
