"""The trade feed loaded into the warehouse by the same ledgered load as the transactions, with
its own key, change column and transformation."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions import strip_whitespace
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.merge import TargetTable
from tallyhouse.operators.transform import TransformSpec
from tallyhouse.plans.ledger import Ledger
from tallyhouse.plans.load import LoadRunner, LoadTarget
from tallyhouse.session import new_work_dir
from tallyhouse.sources.tables import SHARE_TRADES_SCHEMA, read_table

CODES = ("account_ref", "symbol", "side", "venue")
_GIVEN = {f.name: f for f in SHARE_TRADES_SCHEMA.fields}

SHARE_TRADES = TargetTable(
    name="warehouse.share_trades",
    schema=T.StructType([
        T.StructField("etl_runs_key", T.LongType()),
        T.StructField("share_trades_key", T.LongType()),
        *(_GIVEN[c] for c in ("trade_id", "account_ref", "symbol", "side", "quantity", "price")),
        T.StructField("notional", T.DecimalType(38, 8)),
        *(_GIVEN[c] for c in ("commission", "currency", "venue", "status", "executed_at", "ingested_at")),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("modified_at", T.TimestampType()),
    ]),
    business_key=("trade_id",),
    surrogate_key="share_trades_key",
    partition_by=("executed_month", "date_format(executed_at, 'yyyy-MM')"),
)

#: DuckDB SQL for the rows of the target, without the run and surrogate keys.
TARGET_ROWS_SQL = r"""
SELECT trade_id, nullif(upper(trim(account_ref, e' \t\n\r')), '') AS account_ref, nullif(upper(trim(symbol, e' \t\n\r')), '') AS symbol,
       nullif(upper(trim(side, e' \t\n\r')), '') AS side, quantity, price,
       CAST(CAST(quantity AS DECIMAL(19,4)) * CAST(price AS DECIMAL(19,4)) AS DECIMAL(38,8)) AS notional,
       commission, currency, nullif(upper(trim(venue, e' \t\n\r')), '') AS venue, status, executed_at, ingested_at,
       TIMESTAMPTZ '2026-02-01 00:00:00+00' AS created_at, TIMESTAMPTZ '2026-02-01 00:00:00+00' AS modified_at
FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingested_at DESC) AS rn FROM share_trades) WHERE rn = 1
"""


def latest_with_notional(window: DataFrame) -> DataFrame:
    """The latest delivery of each trade, codes trimmed and in upper case (blank: NULL), and
    the exact amount traded."""
    codes = {c: F.nullif(F.upper(strip_whitespace(c)), F.lit("")) for c in CODES}
    return latest_per_key(window, ["trade_id"], ["ingested_at"]) \
        .withColumns({**codes, "notional": (F.col("quantity") * F.col("price")).cast("decimal(38,8)")})


def share_trades_runner(spark: SparkSession, trades: DataFrame, work: str) -> LoadRunner:
    """Loads of ``trades`` into warehouse.share_trades, with ledger and target below ``work``."""
    target = LoadTarget(SHARE_TRADES, TransformSpec(non_null=("trade_id",), unique=("trade_id",)), ("ingested_at",),
                        "share_trades", latest_with_notional)
    return LoadRunner(spark, trades, target, Ledger(spark, f"{work}/ledger"), f"{work}/target")


def load_share_trades(spark: SparkSession, data_dir: str, start: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc),
                      now: datetime = datetime(2026, 2, 1, tzinfo=timezone.utc), step_days: int = 30) -> DataFrame:
    """warehouse.share_trades after loading everything delivered from ``start`` to ``now``, window by window."""
    runner = share_trades_runner(spark, read_table(spark, data_dir, "share_trades"), new_work_dir(spark, "load_share_trades"))
    runner.backfill(start, now, step_days, now, first_key=1)
    return runner.current().select(*SHARE_TRADES.schema.names)
