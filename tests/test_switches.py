"""Changes of stored tables that happen wholly or not at all. All rows are made up."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.quality import load_if_allowed
from tallyhouse.session import new_work_dir
from tallyhouse.sources.catalog import switch_view

SCHEMA = "id string, n int, note string"


def test_view_shows_the_old_table_until_the_new_one_is_complete(spark):
    name, folder = f"switched_{uuid.uuid4().hex}", new_work_dir(spark, "switch")
    spark.range(3).write.parquet(f"{folder}/1")
    switch_view(spark, name, f"{folder}/1")
    with pytest.raises(Exception):
        spark.table(name).select(F.raise_error(F.lit("broken")).alias("x")).write.parquet(f"{folder}/2")
    assert spark.table(name).count() == 3
    spark.table(name).select(F.col("id").cast("string").alias("renamed")).limit(2).write.parquet(f"{folder}/3")
    switch_view(spark, name, f"{folder}/3")
    assert spark.table(name).columns == ["renamed"] and spark.table(name).count() == 2


def test_failed_check_keeps_the_batch_out(spark):
    folder, batch = new_work_dir(spark, "gate"), spark.range(2)
    report = lambda *passed: spark.createDataFrame([(i, p) for i, p in enumerate(passed)], "ordinal int, passed boolean")
    load_if_allowed(batch, report(True, True), folder)
    load_if_allowed(batch, report(True, False), folder)
    assert spark.read.parquet(f"{folder}/loaded").count() == 2
    assert spark.read.parquet(f"{folder}/checks").count() == 4
