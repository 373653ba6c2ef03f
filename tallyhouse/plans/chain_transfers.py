"""The project's own load target: chain_tx -> warehouse.chain_transfers.

Holds the fixed cleaning spec, the target schema and the window extract. Everything is
declarative; the load itself lives in ``tallyhouse.plans.load``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.operators.merge import TargetTable
from tallyhouse.operators.transform import TransformSpec, clean_with_flags

SOURCE_TABLE = "chain_tx"
TARGET_TABLE = "warehouse.chain_transfers"
CHANGE_COLUMNS = ("source_created_at", "source_updated_at")

# Source column -> target column names (the target keeps the source's "tax_hash" spelling).
RENAMES = {
    "tx_hash": "tax_hash",
    "blck_nbr_raw_val": "raw_number_value",
    "eth_amt_001": "ethereum_amount",
    "contract_addr_x": "contract_address",
    "f_is_vld_bool": "is_valid",
}

# The fixed cleaning spec of the load (steps run in TransformSpec's fixed order).
CLEANING_SPEC = TransformSpec(
    rename=RENAMES,
    strip=("sender_address",),
    replace_backslash=("input_data",),
    sanitize=("dirty_text",),
    dates={"event_date": "%Y-%m-%d"},
    ints={"raw_number_value": "long", "transaction_index": "int", "raw_id_str": "long"},
    floats=("raw_value_float",),
    json=("metadata",),
    non_null=("tax_hash", "source_created_at", "source_updated_at"),
    unique=("tax_hash",),
    cast_to={"event_date": "date", "raw_id_str": "string", "raw_value_float": "string"},
)

# Cleaned columns in target order (the transform's output set).
CLEANED_COLUMNS = (
    "id", "raw_number_value", "tax_hash", "ethereum_amount", "transaction_index", "gas_limit",
    "sender_address", "contract_address", "input_data", "metadata", "event_date", "is_valid",
    "raw_id_str", "raw_value_float", "dirty_text", "unique_key_test", "required_field",
    "confirmed_at", "source_created_at", "source_updated_at",
)

TARGET_SCHEMA = T.StructType([
    T.StructField("etl_runs_key", T.LongType()),
    T.StructField("chain_transfers_key", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("raw_number_value", T.LongType()),
    T.StructField("tax_hash", T.StringType()),
    T.StructField("ethereum_amount", T.DecimalType(38, 18)),
    T.StructField("transaction_index", T.IntegerType()),
    T.StructField("gas_limit", T.DecimalType(38, 18)),
    T.StructField("sender_address", T.StringType()),
    T.StructField("contract_address", T.StringType()),
    T.StructField("input_data", T.StringType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("is_valid", T.BooleanType()),
    T.StructField("raw_id_str", T.StringType()),
    T.StructField("raw_value_float", T.StringType()),
    T.StructField("dirty_text", T.StringType()),
    T.StructField("unique_key_test", T.StringType()),
    T.StructField("required_field", T.StringType()),
    T.StructField("confirmed_at", T.TimestampType()),
    T.StructField("source_created_at", T.TimestampType()),
    T.StructField("source_updated_at", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("modified_at", T.TimestampType()),
])

CHAIN_TRANSFERS = TargetTable(
    name=TARGET_TABLE,
    schema=TARGET_SCHEMA,
    business_key=("tax_hash",),
    surrogate_key="chain_transfers_key",
    # Stored by creation month: incremental loads touch recent months only.
    partition_by=("created_month", "date_format(source_created_at, 'yyyy-MM')"),
)


def window_predicate(change_columns: Sequence[str], sdt: datetime | Column, edt: datetime | Column) -> Column:
    """Rows whose change columns fall in the closed window [sdt, edt] (any of them).

    Bounds are literals, so Catalyst pushes the OR of ranges into the Parquet scan.
    """
    lo = sdt if isinstance(sdt, Column) else F.lit(sdt).cast("timestamp")
    hi = edt if isinstance(edt, Column) else F.lit(edt).cast("timestamp")
    cond = None
    for c in change_columns:
        part = (F.col(c) >= lo) & (F.col(c) <= hi)
        cond = part if cond is None else (cond | part)
    # No NULL wrapper: a filter already drops NULL, and a bare OR of ranges is what the
    # Parquet reader can push down.
    return cond


def extract_window(source: DataFrame, sdt: datetime, edt: datetime,
                   change_columns: Sequence[str] = CHANGE_COLUMNS) -> DataFrame:
    """Source rows created or updated inside [sdt, edt]; a row matching twice appears once."""
    return source.where(window_predicate(change_columns, sdt, edt))


def clean_chain_tx(source: DataFrame, checks: Sequence[str] = ("dates", "int", "float")) -> DataFrame:
    """The cleaning spec applied row by row; ``failed_step`` names the first failing check."""
    flagged = clean_with_flags(source, CLEANING_SPEC, checks)
    return flagged.select(*CLEANED_COLUMNS, "failed_step", "failed_column", "failed_value")
