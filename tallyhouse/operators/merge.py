"""Upsert by business key, audit columns, surrogate keys and conforming a batch.

Parquet tables cannot be updated in place, so a merge builds the next version of the
target as a DataFrame: target rows whose key is not in the batch, plus the batch rows
(with the surrogate key and creation time of the target row they replace). The caller
writes it to a new location and then commits it in the run ledger.

Scaling: a merge never broadcasts the target. Only the batch's keys are joined to it, and
adaptive execution broadcasts them if their measured size is small enough; larger batches use
shuffle joins on the key with skew handling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.errors import DataValidationError, SchemaMismatchError
from tallyhouse.session import checkpoint_dir


@dataclass(frozen=True)
class TargetTable:
    """A warehouse target: schema, business key, surrogate key and audit columns."""

    name: str
    schema: T.StructType
    business_key: tuple[str, ...]
    surrogate_key: str | None = None
    run_key_column: str = "etl_runs_key"
    created_column: str = "created_at"
    modified_column: str = "modified_at"
    # Storage partitioning: (column name, SQL expression over the target's columns).
    partition_by: tuple[str, str] | None = None

    @property
    def managed_columns(self) -> tuple[str, ...]:
        cols = [self.run_key_column, self.created_column, self.modified_column]
        if self.surrogate_key:
            cols.append(self.surrogate_key)
        return tuple(cols)

    @property
    def data_columns(self) -> tuple[str, ...]:
        managed = set(self.managed_columns)
        return tuple(f.name for f in self.schema.fields if f.name not in managed)

    def empty(self, spark) -> DataFrame:
        return spark.createDataFrame([], self.schema)


def assign_dense_keys(df: DataFrame, order_by: Sequence[str], key_name: str, base: int = 0) -> DataFrame:
    """Add ``key_name`` = base + 1, base + 2, ... in ``order_by`` order, without one-task windows.

    Rows are range-partitioned and sorted on ``order_by``; a reliable checkpoint pins each
    row's partition and position, the per-partition counts (one row per partition) give
    each partition's offset, and key = base + offset + position + 1. Keys are dense,
    follow the order, and stay fixed even if executors are lost afterwards.
    """
    pid, pos, cnt, off = "__key_pid", "__key_pos", "__key_cnt", "__key_off"
    checkpoint_dir(df.sparkSession)
    placed = (df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
              .withColumn(pid, F.spark_partition_id())
              .withColumn(pos, F.monotonically_increasing_id() - F.shiftleft(F.col(pid).cast("long"), 33))
              .checkpoint(eager=True))
    offsets = (placed.groupBy(pid).agg(F.count(F.lit(1)).alias(cnt))
               .withColumn(off, F.coalesce(F.sum(cnt).over(
                   Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .drop(cnt))
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (placed.join(F.broadcast(offsets), pid)
            .withColumn(key_name, F.lit(base).cast("long") + F.col(off) + F.col(pos) + 1)
            .drop(pid, pos, off))


def max_key(df: DataFrame, column: str) -> int:
    """Largest existing value of ``column`` (0 for none); a one-column aggregate."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def validate_batch_keys(batch: DataFrame, keys: Sequence[str]) -> dict:
    """Count NULL and repeated business keys of a batch in one aggregate."""
    row = batch.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1
                   else F.col(keys[0]).isNull()).alias("null_keys"),
        F.count_distinct(F.struct(*[F.col(k) for k in keys])).alias("distinct_keys"),
    ).first()
    return {"rows": row["rows"], "null_keys": row["null_keys"],
            "surplus": row["rows"] - row["distinct_keys"]}


def require_valid_keys(batch: DataFrame, keys: Sequence[str]) -> int:
    """Raise when the batch has a NULL or repeated key; return its row count."""
    stats = validate_batch_keys(batch, keys)
    if stats["null_keys"]:
        raise DataValidationError(f"batch has {stats['null_keys']} rows with a NULL key {list(keys)}")
    if stats["surplus"]:
        raise DataValidationError(f"batch has {stats['surplus']} duplicate rows on key {list(keys)}")
    return stats["rows"]


def merge_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Next target version: matches take every column from the batch (NULLs included),
    new keys are inserted, nothing is deleted. The batch must have unique, non-NULL keys
    (see ``require_valid_keys``)."""
    columns = target.columns
    missing = [c for c in columns if c not in batch.columns]
    if missing:
        raise SchemaMismatchError(f"batch lacks target columns {missing}")
    kept = target.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch.select(*columns))


def merge_with_audit(target: DataFrame, batch: DataFrame, table: TargetTable, run_key: int,
                     now: datetime, base_key: int | None = None,
                     stats: dict | None = None) -> DataFrame:
    """Upsert with audit columns.

    Every batch row gets ``run_key`` and ``modified_at = now``. A matched row keeps the
    target's surrogate key and ``created_at``; a new key gets ``created_at = now`` and a
    new surrogate key above every existing one (``base_key`` when the caller knows the
    largest existing key, which saves scanning the target's key column). There is no
    changed-row test. When ``stats`` is given, ``stats["max_key"]`` receives the largest
    surrogate key of the result (counted from the new keys only).
    """
    keys = list(table.business_key)
    now_col = F.lit(now).cast("timestamp")
    lookup_cols = keys + [table.created_column] + ([table.surrogate_key] if table.surrogate_key else [])
    existing = target.select(*lookup_cols).join(batch.select(*keys), keys, "left_semi")
    stamped = (batch.select(*table.data_columns)
               .join(existing, keys, "left")
               .withColumn(table.created_column, F.coalesce(F.col(table.created_column), now_col))
               .withColumn(table.modified_column, now_col)
               .withColumn(table.run_key_column, F.lit(run_key).cast("long")))
    if table.surrogate_key:
        base = base_key if base_key is not None else max_key(target, table.surrogate_key)
        matched = stamped.where(F.col(table.surrogate_key).isNotNull())
        unmatched = stamped.where(F.col(table.surrogate_key).isNull()).drop(table.surrogate_key)
        # Keys are numbered on the business key column alone (that is all the checkpoint
        # holds) and joined back to the new rows.
        new_keys = assign_dense_keys(unmatched.select(*keys), keys, table.surrogate_key, base)
        if stats is not None:
            stats["max_key"] = base + new_keys.count()
        stamped = matched.unionByName(unmatched.join(new_keys, keys))
    columns = [f.name for f in table.schema.fields]
    kept = target.join(batch.select(*keys), keys, "left_anti").select(*columns)
    return kept.unionByName(stamped.select(*columns))


def stage_conform(batch: DataFrame, schema: T.StructType, defaults: Mapping[str, object] | None = None,
                  fill: Mapping[str, Column] | None = None) -> DataFrame:
    """Shape a batch like the target: columns by name in target order, strict casts.

    A target column absent from the batch takes its default (``defaults`` literal, or a
    ``fill`` expression), else NULL; explicit NULLs in the batch are never replaced. A
    value that does not fit its target type makes the cast fail (ANSI casts), so the
    action that consumes the result raises instead of silently storing NULL.
    """
    defaults = dict(defaults or {})
    fill = dict(fill or {})
    present = set(batch.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in fill:
            cols.append(fill[f.name].cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(F.lit(defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return batch.select(*cols)
