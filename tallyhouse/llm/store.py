"""Intermediate tables in the session's shared folder.

An operator that uses a result twice, or loops, writes it as Parquet and reads it back: the
lineage is cut, nothing is computed again, and a lost executor costs only its running tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import new_work_dir
from tallyhouse.sources.tables import table_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder below ``spark.checkpoint.dir`` and read it back."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_columns(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)
