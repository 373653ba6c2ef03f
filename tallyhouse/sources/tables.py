"""Named Parquet tables of a data folder, and the declared source schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyhouse.session import apply_runtime_defaults

# Declared schema of the transaction source table, as delivered (before renames and casts).
CHAIN_TX_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("blck_nbr_raw_val", T.StringType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("eth_amt_001", T.DecimalType(38, 18)),
    T.StructField("source_created_at", T.TimestampType()),
    T.StructField("source_updated_at", T.TimestampType()),
    T.StructField("transaction_index", T.StringType()),
    T.StructField("gas_limit", T.DecimalType(38, 18)),
    T.StructField("sender_address", T.StringType()),
    T.StructField("contract_addr_x", T.StringType()),
    T.StructField("input_data", T.StringType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("confirmed_at", T.TimestampType()),
    T.StructField("f_is_vld_bool", T.BooleanType()),
    T.StructField("raw_id_str", T.StringType()),
    T.StructField("raw_value_float", T.StringType()),
    T.StructField("dirty_text", T.StringType()),
    T.StructField("unique_key_test", T.StringType()),
    T.StructField("required_field", T.StringType()),
])

# Declared schema of the run ledger (one row per load run).
LEDGER_SCHEMA = T.StructType([
    T.StructField("etl_runs_key", T.LongType()),
    T.StructField("load_type", T.StringType()),
    T.StructField("sources", T.StringType()),
    T.StructField("script_version", T.StringType()),
    T.StructField("environment", T.StringType()),
    T.StructField("target_database", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_load_date", T.TimestampType()),
    T.StructField("end_load_date", T.TimestampType()),
    T.StructField("script_execution_start_time", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("num_of_records", T.LongType()),
    T.StructField("prev_max_date", T.TimestampType()),
    T.StructField("data_min_date", T.TimestampType()),
    T.StructField("data_max_date", T.TimestampType()),
    T.StructField("script_execution_end_time", T.TimestampType()),
    T.StructField("modified_at", T.TimestampType()),
])

# Declared schema of the trade feed.
SHARE_TRADES_SCHEMA = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("account_ref", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("quantity", T.DecimalType(18, 4)),
    T.StructField("price", T.DecimalType(18, 4)),
    T.StructField("commission", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("executed_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of ``data_dir`` (filters and projections push down).

    Timestamps are UTC instants and every job reports UTC days and hours, so reading
    also pins the session time zone to UTC.
    """
    apply_runtime_defaults(spark)
    return spark.read.parquet(table_path(data_dir, name))
