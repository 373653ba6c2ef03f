"""Files written in each of the supported formats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.session import new_work_dir
from tallyhouse.sources.files import FORMATS, read_format, write_format


@pytest.mark.parametrize("fmt", FORMATS)
def test_files_are_compressed_and_read_back(spark, fmt):
    path = new_work_dir(spark, "files") + f"/{fmt}"
    rows = spark.range(2000).select(F.format_string("%d;\n", "id").alias("id"), F.lit("a made-up text " * 20).alias("text")).coalesce(1)
    write_format(rows, fmt, path)
    back = read_format(spark, fmt, path, rows.schema)
    assert back.count() == 2000 and back.exceptAll(rows).isEmpty()
    files = spark.read.format("binaryFile").load(path)
    assert files.agg(F.sum("length")).first()[0] < 2000 * 300 / 5
