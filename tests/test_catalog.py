"""Catalog helpers: creating missing tables and documenting them."""

from __future__ import annotations

import uuid

from pyspark.sql import types as T

from tallyhouse.session import new_work_dir
from tallyhouse.sources.catalog import column_comments, ensure_table, set_comments


def test_ensure_table_and_comments(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    name = f"cat_test_{uuid.uuid4().hex[:8]}.t"
    location = new_work_dir(spark, "catalog-test")
    assert ensure_table(spark, name, schema, location) is True
    assert ensure_table(spark, name, schema, location) is False
    set_comments(spark, name, "test table", {"k": "business key"})
    comments = {r["column_name"]: r["comment"] for r in column_comments(spark, name).collect()}
    assert comments == {"k": "business key", "v": None}
