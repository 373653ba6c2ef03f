"""Latest row per key with an aggregate instead of a window.

``max_by`` over a struct is a partial aggregate: every map task first reduces its rows
to one per key, so a key holding a third of all rows costs one row per map task in the
shuffle instead of a third of the data in one reduce task. Struct ordering compares
field by field with NULL lowest, which is exactly "latest first, NULLs last".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (NULL lowest).

    ``order`` must end with a tie-breaker that makes the choice deterministic, or ties
    must be exact copies.
    """
    others = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in others]),
                            F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order_cols)])).alias("__row")))
    return picked.select(*keys, *[F.col("__row")[c].alias(c) for c in others]).select(*df.columns)
