"""Operator vectors for the cleaning functions and column operators."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import ConfigError, DataValidationError
from tallyhouse.functions import (
    collapse_breaks,
    escape_backslashes,
    format_date_text,
    is_valid_json,
    parse_float_strict,
    parse_int_strict,
    replace_backslashes,
    strip_to_null,
    strftime_to_spark,
)
from tallyhouse.operators.checks import check_non_null, check_unique, dedup_keep_first, unique_report
from tallyhouse.operators.columns import lowercase_columns, rename_columns, strip_values
from tallyhouse.operators.latest import latest_per_key


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, s {dtype}")


def evaluate(spark, values, expr, dtype="string"):
    df = one_col(spark, values, dtype)
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_strip_values(spark):
    got = evaluate(spark, ["\t a b \n", "\xa0a", "  ", "x　", "\x1ca\x1f", None, "a​b"], strip_to_null("s"))
    assert got == ["a b", "a", None, "x", "a", None, "a​b"]


def test_strip_skips_non_text_and_rejects_unknown(spark):
    df = spark.createDataFrame([(1, " a ")], "n int, s string")
    assert strip_values(df, ["n", "s"]).first() == (1, "a")
    with pytest.raises(ConfigError):
        strip_values(df, ["missing"])


def test_backslashes(spark):
    assert evaluate(spark, ["a\\b", "\\", None], replace_backslashes("s")) == ["ab", "", None]
    assert evaluate(spark, ["a\\b", None], escape_backslashes("s")) == ["a\\\\b", None]


def test_sanitize(spark):
    got = evaluate(spark, ["a\r\n\tb", "\n", "", "nan", "NaN", "None", None], collapse_breaks("s"))
    assert got == ["a b", " ", None, None, "NaN", "None", None]


def test_sanitize_replacement_is_literal(spark):
    assert evaluate(spark, ["a\nb"], collapse_breaks("s", "$1\\")) == ["a$1\\b"]


def test_format_dates(spark):
    text, bad = format_date_text("s", "%Y-%m-%d")
    df = one_col(spark, ["2024-03-05 10:11:12", "2024-03-05", "01/02/2024", None, "", "2024-02-30", "x"])
    rows = df.orderBy("i").select(text, bad).collect()
    assert [tuple(r) for r in rows] == [("2024-03-05", False), ("2024-03-05", False), ("2024-01-02", False),
                                        (None, False), (None, False), (None, True), (None, True)]


def test_strftime_mapping():
    assert strftime_to_spark("%Y-%m-%d %H:%M:%S.%f%z") == "yyyy-MM-dd HH:mm:ss.SSSSSSxx"
    with pytest.raises(ConfigError):
        strftime_to_spark("%j")


def test_to_int_strict(spark):
    value, bad = parse_int_strict("s")
    vals = ["7", "7.0", " 7 ", "1e3", "2.1534567e7", "9007199254740993", None, "", "1.3", "abc",
            "9223372036854775808", "1.0000000000000000001", "2500e-2"]
    rows = [tuple(r) for r in one_col(spark, vals).orderBy("i").select(value, bad).collect()]
    assert rows == [(7, False), (7, False), (7, False), (1000, False), (21534567, False),
                    (9007199254740993, False), (None, False), (None, False), (None, True), (None, True),
                    (None, True), (None, True), (25, False)]


def test_to_int_strict_int_range(spark):
    value, bad = parse_int_strict("s", "int")
    rows = [tuple(r) for r in one_col(spark, ["2147483647", "2147483648"]).orderBy("i").select(value, bad).collect()]
    assert rows == [(2147483647, False), (None, True)]


def test_to_float_strict(spark):
    value, bad = parse_float_strict("s")
    vals = ["1.5", "1.5e2", "", "  ", "NaN", "nan", "abc", "1d", "0x1p3", None]
    rows = [tuple(r) for r in one_col(spark, vals).orderBy("i").select(value, bad).collect()]
    assert rows == [(1.5, False), (150.0, False), (None, False), (None, False), (None, False), (None, False),
                    (None, True), (None, True), (None, True), (None, False)]


def test_json_validity(spark):
    got = evaluate(spark, ['{"a":1}', '{"a":1,"a":2}', "[1,2]", "nope", None], is_valid_json("s"))
    assert got == [True, False, True, False, True]


def test_serialize_struct_and_array(spark):
    from tallyhouse.operators.columns import serialize_json

    df = spark.createDataFrame([(1, None, "{\"x\": 1}")], "a int, b int, j string").select(
        F.struct("a", "b").alias("st"), F.array(F.lit(1), F.lit(2)).alias("ar"), "j")
    out = serialize_json(df, ["st", "ar", "j"]).first()
    assert tuple(out) == ('{"a":1,"b":null}', "[1,2]", '{"x": 1}')


def test_rename_swap_and_unknown(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert rename_columns(df, {"a": "b", "b": "a"}).columns == ["b", "a"]
    assert rename_columns(df, {"a": "b", "b": "a"}).first() == (1, 2)
    with pytest.raises(ConfigError):
        rename_columns(df, {"A": "x"})
    assert rename_columns(df, {}) is df


def test_lowercase_and_collision(spark):
    df = spark.createDataFrame([(1, 2)], "ID int, Name int")
    assert lowercase_columns(df).columns == ["id", "name"]
    with pytest.raises(ConfigError):
        lowercase_columns(spark.createDataFrame([(1, 2)], "ID int, id int"))


def test_check_unique_surplus_counts_null_keys_equal(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,)], "k int")
    assert unique_report(df, ["k"]).first()["surplus"] == 3
    with pytest.raises(DataValidationError):
        check_unique(df, ["k"])


def test_check_non_null_names_first_listed_column(spark):
    df = spark.createDataFrame([(1, None, float("nan"))], "a int, b int, c double")
    with pytest.raises(DataValidationError, match="'b'"):
        check_non_null(df, ["a", "b", "c"])
    with pytest.raises(DataValidationError, match="'c'"):
        check_non_null(df, ["a", "c"])


def test_keep_first(spark):
    df = spark.createDataFrame([(1, 2), (1, 1), (2, 3)], "k int, seq int")
    got = sorted(tuple(r) for r in dedup_keep_first(df, ["k"], [F.col("seq")]).collect())
    assert got == [(1, 1), (2, 3)]
    with pytest.raises(DataValidationError):
        dedup_keep_first(df, ["k"], [])


def test_latest_per_key_orders_nulls_lowest(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 5, "b"), (1, 3, "c"), (2, None, "d")], "k int, t int, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["t"]).collect())
    assert got == [(1, 5, "b"), (2, None, "d")]


def test_decimal_amount_kept_exact(spark):
    value, _ = parse_int_strict("s")
    df = spark.createDataFrame([(Decimal("7.000000000000000000"),)], "s decimal(38,18)")
    assert df.select(value).first()[0] == 7
