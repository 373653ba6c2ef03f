"""The declarative cleaning pipeline.

A ``TransformSpec`` lists up to twelve optional steps. They always run in one fixed
order, and later steps refer to the renamed, lower-cased names:

    rename -> lowercase -> strip -> replace backslash -> escape backslash -> sanitize
    -> dates -> int -> float -> json -> non-null -> unique

Two forms share the same expressions:

* ``clean_with_flags`` is row-level: a value failing its step becomes NULL and the row
  carries the first failing check (``failed_step``) plus the failing column and raw text.
  It is a single narrow projection, so it streams through whole-stage codegen.
* ``transform_dataframe`` is the raising form: one aggregate over the flagged rows finds
  the first failing step (in step order) and raises; otherwise the cleaned frame is
  returned unchanged and lazy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import DataValidationError
from tallyhouse.functions import (
    collapse_breaks,
    escape_backslashes,
    format_date_text,
    is_valid_json,
    parse_float_strict,
    parse_int_strict,
    replace_backslashes,
    strip_to_null,
    to_json_text,
)
from tallyhouse.operators.checks import surplus_rows
from tallyhouse.operators.columns import lowercase_columns, rename_columns, require_columns

FAILURE_COLUMN = "__failures"
ROW_CHECKS = ("dates", "int", "float", "json", "not_null")


@dataclass(frozen=True)
class TransformSpec:
    """Frozen description of the cleaning steps; every field is optional."""

    rename: Mapping[str, str] = field(default_factory=dict)
    lowercase: bool = True
    strip: Sequence[str] = ()
    replace_backslash: Sequence[str] = ()
    escape_backslash: Sequence[str] = ()
    sanitize: Sequence[str] = ()
    dates: Mapping[str, str] = field(default_factory=dict)
    ints: Mapping[str, str] = field(default_factory=dict)
    floats: Sequence[str] = ()
    json: Sequence[str] = ()
    non_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    # Final types per column once all steps ran (e.g. a reformatted date text to date).
    cast_to: Mapping[str, str] = field(default_factory=dict)
    replace_with: str = ""
    sanitize_with: str = " "


def _failure(check: str, column: str, bad: Column, raw: Column) -> Column:
    return F.when(bad, F.struct(F.lit(check).alias("check"), F.lit(column).alias("column"),
                                raw.cast("string").alias("value")))


def clean_with_flags(df: DataFrame, spec: TransformSpec, checks: Sequence[str] = ROW_CHECKS) -> DataFrame:
    """Apply the row-level steps; add ``failed_step``, ``failed_column``, ``failed_value``.

    ``checks`` selects which row checks may fail a row (a subset of
    'dates', 'int', 'float', 'json', 'not_null'), reported in that order.

    The step expressions are composed in Python and emitted as three projections
    (text steps with conversions, flags, final columns), which keeps analysis and code
    generation small; each parse is evaluated once and the flags read its result.
    """
    out = rename_columns(df, spec.rename)
    if spec.lowercase:
        out = lowercase_columns(out)
    for cols in (spec.strip, spec.replace_backslash, spec.escape_backslash, spec.sanitize,
                 list(spec.dates), list(spec.ints), spec.floats, spec.json, spec.non_null, spec.unique):
        require_columns(out, cols)
    types = {f.name: f.dataType for f in out.schema.fields}
    string_cols = {c for c, t in out.dtypes if t == "string"}

    # Text steps, in order, composed per column.
    expr: dict[str, Column] = {c: F.col(c) for c in out.columns}
    for c in spec.strip:
        if c in string_cols:
            expr[c] = strip_to_null(expr[c])
    for c in spec.replace_backslash:
        expr[c] = replace_backslashes(expr[c], spec.replace_with)
    for c in spec.escape_backslash:
        expr[c] = escape_backslashes(expr[c])
    for c in spec.sanitize:
        expr[c] = collapse_breaks(expr[c].cast("string"), spec.sanitize_with)

    # Conversions: one struct(value, bad) per converted column, from the raw text.
    temps: dict[str, Column] = {}
    kinds: list[tuple[str, str]] = []

    def tmp(name: str) -> str:
        return f"__v_{name}"

    for c, fmt in spec.dates.items():
        value, bad = format_date_text(expr[c], fmt)
        temps[tmp(c)] = F.struct(value.alias("v"), bad.alias("bad"))
        kinds.append(("dates", c))
    for c, target in spec.ints.items():
        value, bad = parse_int_strict(expr[c], target)
        temps[tmp(c)] = F.struct(value.alias("v"), bad.alias("bad"))
        kinds.append(("int", c))
    for c in spec.floats:
        value, bad = parse_float_strict(expr[c])
        temps[tmp(c)] = F.struct(value.alias("v"), bad.alias("bad"))
        kinds.append(("float", c))
    for c in spec.json:
        serialized = to_json_text(expr[c], types[c])
        temps[tmp(c)] = F.struct(serialized.alias("v"), (~is_valid_json(serialized)).alias("bad"))
        kinds.append(("json", c))
    raw_names = {c: f"__raw_{c}" for _, c in kinds}
    stage1 = out.select(*[expr[c].alias(c) for c in out.columns],
                        *[F.col(c).cast("string").alias(raw_names[c]) for c in raw_names],
                        *[v.alias(k) for k, v in temps.items()])

    # Flags from the conversion results, in check order; non-null sees converted values.
    final = {c: F.col(c) for c in out.columns}
    for _, c in kinds:
        final[c] = F.col(tmp(c))["v"]
    flags = [(kind, c, F.col(tmp(c))["bad"]) for kind, c in kinds]
    flags += [("not_null", c, final[c].isNull()) for c in spec.non_null]
    failures = [_failure(kind, c, bad, F.col(raw_names.get(c, c))) for kind, c, bad in flags if kind in checks]
    for c, t in spec.cast_to.items():
        final[c] = final[c].cast(t)
    if failures:
        first = F.try_element_at(F.filter(F.array(*failures), lambda x: x.isNotNull()), F.lit(1))
    else:
        first = F.lit(None).cast("struct<check:string,column:string,value:string>")
    stage2 = stage1.select(*[final[c].alias(c) for c in out.columns], first.alias(FAILURE_COLUMN))
    return stage2.select(*out.columns,
                         F.col(FAILURE_COLUMN)["check"].alias("failed_step"),
                         F.col(FAILURE_COLUMN)["column"].alias("failed_column"),
                         F.col(FAILURE_COLUMN)["value"].alias("failed_value"))


def validation_report(flagged: DataFrame, spec: TransformSpec) -> DataFrame:
    """One aggregate row over ``clean_with_flags`` output: per-step failing row counts and
    the surplus over the unique key."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for step in ROW_CHECKS:
        aggs.append(F.count_if(F.col("failed_step") == step).alias(f"failed_{step}"))
    if spec.unique:
        aggs.append(surplus_rows(flagged, spec.unique).alias("unique_surplus"))
    return flagged.agg(*aggs)


def first_failure(report_row, spec: TransformSpec) -> str | None:
    """Message for the first failing step of a ``validation_report`` row, in step order."""
    for step in ROW_CHECKS:
        n = report_row[f"failed_{step}"]
        if n:
            return f"step '{step}' failed on {n} rows"
    if spec.unique and report_row["unique_surplus"]:
        return f"{report_row['unique_surplus']} duplicate rows found on key {list(spec.unique)}"
    return None


def transform_dataframe(df: DataFrame, spec: TransformSpec) -> DataFrame:
    """Raising form: validate once, then return the cleaned frame (without flag columns)."""
    flagged = clean_with_flags(df, spec)
    row = validation_report(flagged, spec).first()
    message = first_failure(row, spec)
    if message:
        raise DataValidationError(message)
    return flagged.drop("failed_step", "failed_column", "failed_value")
