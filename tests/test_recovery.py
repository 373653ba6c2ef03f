"""Restarts, replays and table moves keep what was committed; lax input is told apart. All rows are made up."""

from __future__ import annotations

import pytest

from tallyhouse.errors import ConfigError
from tallyhouse.functions.dates import parse_date_text
from tallyhouse.functions.json_text import is_valid_json
from tallyhouse.plans.trades import move_table
from tallyhouse.session import new_work_dir
from tallyhouse.sources.files import read_csv


@pytest.mark.parametrize("managed", [True, False])
def test_moved_tables_keep_their_rows(spark, managed):
    work = new_work_dir(spark, "move")
    for name in ("here", "there"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{work}/{name}'")
    old, new = f"here.rows_{managed}", f"there.rows_{managed}"
    writer = spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string").write.partitionBy("part")
    (writer if managed else writer.option("path", f"{work}/files")).saveAsTable(old)
    move_table(spark, old, new)
    assert sorted(tuple(r) for r in spark.table(new).select("n", "part").collect()) == [(1, "a"), (2, "b")]
    assert not spark.catalog.tableExists(old)
    spark.range(1).write.option("path", f"{work}/other").saveAsTable(old)
    with pytest.raises(ConfigError):
        move_table(spark, old, new)


def test_text_after_a_json_value_is_invalid(spark):
    texts = ['{"a":1}', "[1]", "null", '{"a":1} xyz', '{"a":1}{"b":2}', "1], [2", "1, 2", '1, "w":2', None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(is_valid_json("t")).collect()
    assert [r[0] for r in rows] == [True, True, True, False, False, False, False, False, True]


def test_padded_dates_are_bad(spark):
    texts = ["2025-01-01", " 2025-01-01 ", "  ", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_date_text("t")[1]).collect()
    assert [r[0] for r in rows] == [False, True, True, False, False]


def test_csv_files_with_different_headers_fail(spark):
    path = new_work_dir(spark, "csv")
    for header in ("x;y", "y;x"):
        spark.createDataFrame([(header,), ("1;2",)], "value string").coalesce(1).write.mode("append").text(path)
    with pytest.raises(Exception, match="header"):
        read_csv(spark, path, spark.createDataFrame([], "x int, y int").schema).collect()
