"""The star schema flow: many deliveries against one, replays, blocked deliveries, and reference SQL."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import DataValidationError
from tallyhouse.plans.oracles import ORACLE_SQL
from tallyhouse.plans.star import StarSchema, prepared_transactions
from tallyhouse.session import new_work_dir
from tallyhouse.sources.tables import read_table
from tests.compare import normalized, spark_rows

WITHOUT_KEY = ["activity_date", "sender", "version_no", "tx", "amount"]


def feeds(spark, folder):
    return read_table(spark, folder, "account_updates"), read_table(spark, folder, "chain_tx")


def rows_of(fact):
    return normalized(spark_rows(fact, WITHOUT_KEY))


def test_late_update_gives_stored_facts_new_keys(spark, small_dir):
    accounts, transactions = feeds(spark, small_dir)
    at = lambda day: datetime(2025, 3, day, tzinfo=timezone.utc)
    update = lambda tier, day, sent: ("0xAB ", "label", "defi", tier, "DE", "verified", "crm", at(day), at(sent))
    made_up = {"id": "1", "tx_hash": "0x1", "sender_address": " 0xab", "eth_amt_001": Decimal(2),
               "source_created_at": at(20), "source_updated_at": at(20), "confirmed_at": at(20)}
    row = prepared_transactions(spark.createDataFrame([tuple(made_up.get(c) for c in transactions.columns)], transactions.schema))
    star = StarSchema(spark, new_work_dir(spark, "star"))
    star.deliver(date(2025, 3, 1), spark.createDataFrame([update(1, 1, 1)], accounts.schema), row)
    first = star.fact().first()
    star.deliver(date(2025, 4, 1), spark.createDataFrame([update(2, 10, 28)], accounts.schema), row.limit(0))
    second = star.fact().collect()
    assert (first.sender, first.version_no, first.tx) == ("0xab", 1, 1)
    assert len(second) == 1 and second[0].version_no == 2 and second[0].account_key != first.account_key

    # A delivery with missing keys is reported and changes nothing.
    broken = accounts.limit(0).unionByName(spark.createDataFrame([(None, at(11))], "address string, updated_at timestamp"), allowMissingColumns=True)
    with pytest.raises(DataValidationError, match="accounts has 1 null_keys"):
        star.deliver(date(2025, 5, 1), broken, row.withColumn("tax_hash", F.lit("0x2")))
    assert star.fact().collect() == second
    assert star.checks().where("blocks AND violations > 0").count() == 1
