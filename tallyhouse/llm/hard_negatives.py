"""Hard negatives for contrastive training, from exact integer products of embedding blocks.

Anchors and candidates are cut into blocks of bounded size. Every anchor block meets every block
of candidates once, in whatever task that falls to; the scores of such a tile come from one matrix
product by Strassen's recursion. A tile leaves only the best few rows of each anchor, and such
short lists merge with each other. The first round finds each anchor's positives, the second the
best rows inside each positive's window of scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.store import read_columns, stored

POSITIVES = 5
NEGATIVES = 10
# Negatives score between these percentages of their positive's score.
WINDOW = (30, 90)
BLOCK_ANCHORS = 512
BLOCK_CANDIDATES = 8192
SCALE = 256
# Scaled components are held within this bound, so that products fit 64 bits.
MAX_COMPONENT = 1 << 25
_LEAF = 32
_NONE = np.iinfo(np.int64).min
_POSITIVES = "array<struct<id: long, score: long>>"


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices.

    Odd sides are padded with zeros. Small blocks are multiplied in doubles where no sum can pass
    2**53, which is exact too, and in int64 elsewhere.
    """
    m, k, n = a.shape[0], a.shape[1], b.shape[1]
    if min(m, k, n) <= _LEAF:
        largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * k
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64) if largest < 1 << 53 else a @ b
    if m % 2 or k % 2 or n % 2:
        return strassen(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))))[:m, :n]
    m, k, n = m // 2, k // 2, n // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * m, 2 * n), np.int64)
    out[:m, :n] = p1 + p4 - p5 + p7
    out[:m, n:] = p3 + p5
    out[m:, :n] = p2 + p4
    out[m:, n:] = p1 - p2 + p3 + p6
    return out


def best_places(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest allowed scores of each row, equal ones by column."""
    held = np.where(allowed, scores, _NONE)
    if held.shape[1] > count:
        least = np.partition(held, held.shape[1] - count, axis=1)[:, [held.shape[1] - count]]
        above = held > least
        level = (held == least) & allowed
        keep = above | level & (np.cumsum(level, axis=1) <= count - above.sum(axis=1, keepdims=True))
        return np.nonzero(keep)
    return np.nonzero(allowed)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    lists = column.combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def _tile(positives: int, negatives: int, window: tuple[int, int], second: bool):
    """Short lists of one tile: positives, or with ``second`` the negatives of known positives."""
    def run(table: pa.Table) -> pa.Table:
        is_anchor = table.column("anchor")
        anchors, rows = table.filter(is_anchor), table.filter(pc.invert(is_anchor)).sort_by("id")
        found: list[tuple] = []
        if anchors.num_rows and rows.num_rows:
            width = pc.max(pc.list_value_length(table.column("vector"))).as_py()
            scores = strassen(_matrix(anchors.column("vector"), width), np.ascontiguousarray(_matrix(rows.column("vector"), width).T))
            anchor_ids, ids = anchors.column("id").to_numpy(), rows.column("id").to_numpy()
            same = anchors.column("label").to_numpy()[:, None] == rows.column("label").to_numpy()[None]
            if not second:
                i, j = best_places(scores, same & (anchor_ids[:, None] != ids[None]), positives)
                found.append((anchor_ids[i], ids[j], scores[i, j], ids[j], scores[i, j]))
            else:
                known = anchors.column("positives").combine_chunks()
                counts = pc.list_value_length(known).to_numpy()
                starts = np.cumsum(counts) - counts
                pairs = known.flatten()
                pair_ids, pair_scores = (pairs.field(k).to_numpy() for k in ("id", "score"))
                for place in range(int(counts.max(initial=0))):
                    some = np.flatnonzero(counts > place)
                    at = starts[some] + place
                    own = scores[some]
                    low, high = (pair_scores[at, None] * part for part in window)
                    i, j = best_places(own, ~same[some] & (100 * own >= low) & (100 * own <= high), negatives)
                    found.append((anchor_ids[some[i]], pair_ids[at[i]], pair_scores[at[i]], ids[j], own[i, j]))
        columns = [np.concatenate([part[k] for part in found]) if found else np.empty(0, np.int64) for k in range(5)]
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "id", "score"), map(pa.array, columns))))

    return run


def _scaled(vector: Column) -> Column:
    bound = float(MAX_COMPONENT)
    return F.transform(vector, lambda x: F.greatest(F.lit(-bound), F.least(F.lit(bound), F.floor(x.cast("double") * SCALE).cast("double"))).cast("int"))


def usable_rows(rows: DataFrame, id_column: str, vector_column: str, label: Column) -> DataFrame:
    """``id``, ``label`` and scaled ``vector`` of the rows that take part, one for each id."""
    vector = F.col(vector_column)
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col(id_column).isNotNull() & label.isNotNull() & vector.isNotNull() & ~bad) \
        .select(F.col(id_column).cast("long").alias("id"), label.cast("long").alias("label"), _scaled(vector).alias("vector")) \
        .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")


def _short_lists(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], run) -> DataFrame:
    """What the tiles of all anchor blocks and all candidate blocks leave."""
    anchor_blocks, row_blocks = blocks
    spread = lambda df, own, count, other, others: df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")) \
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
    left = spread(anchors, "a", anchor_blocks, "b", row_blocks).withColumn("anchor", F.lit(True))
    right = spread(rows.withColumn("positives", F.lit(None).cast(_POSITIVES)), "b", row_blocks, "a", anchor_blocks) \
        .withColumn("anchor", F.lit(False))
    return left.unionByName(right).groupBy("a", "b").applyInArrow(
        run, "anchor_id long, positive_id long, positive_score long, id long, score long")


def _best(df: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                        label: Column | None = None, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        window: tuple[int, int] = WINDOW) -> DataFrame:
    """The best rows of other labels that score clearly below each of an anchor's positives.

    ``is_anchor`` is a condition on the column ``id``. Components x count as floor(256 * x); a
    score is the integer inner product with the anchor, higher first, equal ones by smaller id. An
    anchor's positives are its first ``positives`` other rows of the same label. For each anchor and
    positive, the first ``negatives`` rows of other labels within ``window`` (percentages of the
    positive's score) are returned: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.

    Rows without id, label or vector, and those with a missing or non-finite component, take no
    part. Of rows with the same id, the smallest by label, then vector, counts. Shorter vectors are
    filled up with zeros; components beyond 2**17 count as 2**17. An empty table gives no rows.
    """
    usable = stored(usable_rows(rows, id_column, vector_column, F.col("label") if label is None else label), "vectors")
    chosen = usable.where(is_anchor)
    blocks = (-(-chosen.count() // BLOCK_ANCHORS) or 1, -(-usable.count() // BLOCK_CANDIDATES) or 1)
    plain = chosen.withColumn("positives", F.lit(None).cast(_POSITIVES))
    near = _best(_short_lists(plain, usable, blocks, _tile(positives, negatives, window, False)), ["anchor_id"], positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    known = stored(chosen.join(near, "id"), "positives")
    far = _best(_short_lists(known, usable, blocks, _tile(positives, negatives, window, True)), ["anchor_id", "positive_id"], negatives)
    return far.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mined_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth row of the ``embeddings`` table; each seventh row moves to the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(read_columns(spark, data_dir, "embeddings", "vec_id", "embedding", "label"), F.col("id") % 100 == 0, label=label)
