"""Property tests: the strict parsers against a plain Python reference."""

from __future__ import annotations

import math
import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyhouse.functions import parse_float_strict, parse_int_strict

LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1
NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def reference_int(text):
    """Exact integer value of decimal text, or None; bad when present but not an integer."""
    if text is None or text.strip() == "":
        return None, False
    s = text.strip()
    if not NUMBER.match(s):
        return None, True
    try:
        d = Decimal(s)
    except InvalidOperation:
        return None, True
    if d != d.to_integral_value() or not (LONG_MIN <= int(d) <= LONG_MAX):
        return None, True
    return int(d), False


def reference_float(text):
    if text is None or text.strip() == "" or re.fullmatch(r"[+-]?nan", text.strip(), re.I):
        return None, False
    s = text.strip()
    if not NUMBER.match(s):
        return None, True
    return float(s), False


digits = st.text("0123456789", min_size=1, max_size=12)
numbers = st.one_of(
    st.integers(min_value=-(10 ** 20), max_value=10 ** 20).map(str),
    st.builds(lambda a, b: f"{a}.{b}", digits, st.text("0123456789", max_size=6)),
    st.builds(lambda a, b, e: f"{a}.{b}e{e}", digits, st.text("0", max_size=3), st.integers(-3, 12)),
    st.builds(lambda a, e: f"{a}E{e}", digits, st.integers(-8, 8)),
    st.sampled_from(["", "  ", " 7 ", "+5", "-0", ".5", "5.", "n/a", "1.5d", "0x1p3", "NaN", "abc", "1e", "--1"]),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(numbers, min_size=1, max_size=150))
def test_int_parser_matches_reference(spark, texts):
    value, bad = parse_int_strict("s")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = [(r[0], r[1]) for r in df.orderBy("i").select(value, bad).collect()]
    assert got == [reference_int(t) for t in texts]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(numbers, min_size=1, max_size=150))
def test_float_parser_matches_reference(spark, texts):
    value, bad = parse_float_strict("s")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = [(r[0], r[1]) for r in df.orderBy("i").select(value, bad).collect()]
    want = [reference_float(t) for t in texts]
    for (gv, gb), (wv, wb) in zip(got, want):
        assert gb == wb
        assert (gv is None and wv is None) or math.isclose(gv, wv, rel_tol=0, abs_tol=0) or gv == wv


keys = st.text("abcdef", min_size=1, max_size=2)
values = st.one_of(st.none(), st.integers(-5, 5))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(keys, values, max_size=12), st.dictionaries(keys, values, max_size=12))
def test_upsert_matches_dictionary_update(spark, target, batch):
    from datetime import datetime

    from pyspark.sql import types as T

    from tallyhouse.operators.merge import TargetTable, merge_upsert, merge_with_audit

    plain = "k string, v int"
    t_df = spark.createDataFrame(sorted(target.items()), plain)
    b_df = spark.createDataFrame(sorted(batch.items()), plain)
    got = dict(tuple(r) for r in merge_upsert(t_df, b_df, ["k"]).collect())
    assert got == {**target, **batch}

    audited = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType()),
                            T.StructField("sk", T.LongType()), T.StructField("created_at", T.TimestampType()),
                            T.StructField("modified_at", T.TimestampType()),
                            T.StructField("etl_runs_key", T.LongType())])
    table = TargetTable("t", audited, ("k",), "sk")
    then, now = datetime(2025, 1, 1), datetime(2025, 2, 1)
    existing = {k: i + 1 for i, k in enumerate(sorted(target))}
    t_rows = [(k, v, existing[k], then, then, 1) for k, v in sorted(target.items())]
    merged = {r["k"]: r for r in merge_with_audit(spark.createDataFrame(t_rows, audited), b_df, table, 2,
                                                  now, base_key=len(existing)).collect()}
    assert set(merged) == set(target) | set(batch)
    new_keys = sorted(k for k in batch if k not in target)
    for k, r in merged.items():
        if k in batch:
            assert r["v"] == batch[k] and r["etl_runs_key"] == 2 and r["modified_at"] == now
        else:
            assert r["v"] == target[k] and r["etl_runs_key"] == 1
        if k in target:
            assert r["sk"] == existing[k] and r["created_at"] == then
        else:
            assert r["sk"] == len(existing) + 1 + new_keys.index(k) and r["created_at"] == now
