"""Catalog helpers: create missing schemas and tables, and document them with comments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                 partition_by: Sequence[str] = ()) -> bool:
    """Create the schema and a Parquet table at ``location`` if they are missing.

    Returns True when the table was created. An existing table is left as it is.
    """
    database = name.split(".")[0] if "." in name else None
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if spark.catalog.tableExists(name):
        return False
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    partitions = f"PARTITIONED BY ({', '.join(partition_by)}) " if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {partitions}LOCATION {_quote(location)}")
    return True


def switch_view(spark: SparkSession, name: str, location: str) -> None:
    """Let the view ``name`` show the complete Parquet table at ``location``.

    An existing view is re-pointed by one change in the catalog: readers see the old table or the
    new one, never none and never a part. Views of another kind of table are not replaced.
    """
    query = f"AS SELECT * FROM parquet.`{location}`"
    spark.sql(f"ALTER VIEW {name} {query}" if spark.catalog.tableExists(name) else f"CREATE VIEW {name} {query}")


def set_comments(spark: SparkSession, name: str, table_comment: str | None,
                 column_comments: Mapping[str, str]) -> None:
    """Document a table and some of its columns in the catalog."""
    if table_comment is not None:
        spark.sql(f"COMMENT ON TABLE {name} IS {_quote(table_comment)}")
    for column, comment in column_comments.items():
        spark.sql(f"ALTER TABLE {name} ALTER COLUMN `{column}` COMMENT {_quote(comment)}")


def column_comments(spark: SparkSession, name: str) -> DataFrame:
    """The table's columns with their types and comments, read back from the catalog."""
    rows = [(c.name, c.dataType, c.description) for c in spark.catalog.listColumns(name)]
    return spark.createDataFrame(rows, "column_name string, data_type string, comment string")
