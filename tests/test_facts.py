"""Date-partition replacement of the revenue fact on hand-made rows."""

from __future__ import annotations

import uuid
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.plans.trades import FACT_SCHEMA, read_fact, register_fact_table, replace_fact_dates, write_fact
from tallyhouse.session import new_work_dir


def fact_rows(spark, rows):
    full = [(d, acct, "AAA", "USD", 1, n, Decimal("1.0000"), Decimal("1.00000000"), Decimal("1.00"), 1.0)
            for d, acct, n in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


def test_replace_touched_dates_only(spark):
    location = new_work_dir(spark, "fact-test")
    write_fact(fact_rows(spark, [(date(2025, 1, 1), "A", 1), (date(2025, 1, 2), "A", 2), (date(2025, 1, 3), "A", 3)]),
               location)
    table = f"fact_test_{uuid.uuid4().hex[:8]}"
    register_fact_table(spark, f"tst.{table}", location)
    rebuilt = fact_rows(spark, [(date(2025, 1, 2), "B", 7)])
    affected = spark.createDataFrame([(date(2025, 1, 2),), (date(2025, 1, 3),)], "trade_date date")
    replace_fact_dates(spark, f"tst.{table}", rebuilt, affected)
    got = sorted((r["trade_date"], r["account_ref"], r["trades"]) for r in spark.table(f"tst.{table}").collect())
    # Day 1 untouched, day 2 replaced, day 3 emptied and dropped.
    assert got == [(date(2025, 1, 1), "A", 1), (date(2025, 1, 2), "B", 7)]
    # Replaying the same replacement changes nothing.
    replace_fact_dates(spark, f"tst.{table}", rebuilt, affected)
    again = sorted((r["trade_date"], r["account_ref"], r["trades"]) for r in spark.table(f"tst.{table}").collect())
    assert again == got
    assert read_fact(spark, location).where(F.col("trade_date") == date(2025, 1, 1)).count() == 1
