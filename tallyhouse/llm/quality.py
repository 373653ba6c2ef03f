"""Quality selection by importance resampling over hashed n-grams.

Two bags-of-n-grams models are counted: one over texts labelled good, one over all raw text. The
importance weight of a document says how much likelier its n-grams are under the first model.
Documents are then drawn without replacement in proportion to their weights, which is the same as
keeping the largest sums of log weight and Gumbel noise.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.store import read_columns, stored
from tallyhouse.llm.words import SequenceHashes, hash_words, split_words, text_slices

BUCKETS = 1 << 16
#: Labelled rows that the target model is fitted on, at most. This bounds the broadcast side of the join.
MAX_LABELS = 20_000
#: Log weights are those of a text of this many n-grams, so that long texts aren't surer than short ones.
EVIDENCE = 1000
_RANK_BITS = 40
_DIGIT_BITS = 10


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words and word pairs, and the place of the text each belongs to."""
    words, counts = split_words(texts)
    hashes = hash_words(words)
    docs = np.repeat(np.arange(len(counts)), counts)
    inside = docs[1:] == docs[:-1]
    pairs = SequenceHashes(hashes).windows(2)[inside]
    return (np.concatenate([hashes, pairs]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([docs, docs[1:][inside]])


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for part in text_slices(batches):
        buckets, docs = _features(part.column("text"))
        good = part.column("good").fill_null(False).to_numpy(zero_copy_only=False)
        raw += np.bincount(buckets, minlength=BUCKETS)
        target += np.bincount(buckets[good[docs]], minlength=BUCKETS)
    some = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(raw[some]), pa.array(target[some])], ["bucket", "raw", "target"])


def _weigh(ratios: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            buckets, docs = _features(part.column("text"))
            counts = np.bincount(docs, minlength=part.num_rows)
            means = np.bincount(docs, ratios[buckets], part.num_rows) / np.maximum(counts, 1)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(counts.astype(np.int64)), pa.array(means * EVIDENCE)],
                                             ["id", "n_features", "log_weight"])

    return run


def log_ratios(texts: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> np.ndarray:
    """The log ratio of target to raw probability of each bucket.

    ``texts`` has columns ``id`` and ``text``; ``labels`` has ``id`` and ``good``.
    """
    known = stored(labels.where("id IS NOT NULL AND good IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(max_labels), "labels")
    good = known.where("good").distinct()
    counts = texts.join(F.broadcast(good), "id", "left").select("text", "good") \
        .mapInArrow(_count, "bucket long, raw long, target long") \
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    raw[counts["bucket"]] += counts["raw"]
    target[counts["bucket"]] += counts["target"]
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def _kth_largest_rank(ranks: DataFrame, k: int) -> int:
    """The k-th largest value of ``rank``, found digit by digit from counts of at most 1024 digits."""
    prefix = 0
    for shift in range(_RANK_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        digits = ranks.where(F.shiftright("rank", shift + _DIGIT_BITS) == prefix) \
            .groupBy(F.shiftright("rank", shift).alias("digit")).count().collect()
        for digit, count in sorted(digits, reverse=True):
            if k <= count:
                prefix = digit
                break
            k -= count
    return prefix


def _number_good(weighed: DataFrame, labels: DataFrame) -> int:
    """How many documents have a log weight above the one that divides good from bad labels.

    As many labelled documents lie above the dividing weight as have a good label.
    """
    judged = stored(weighed.join(labels.where("good IS NOT NULL"), "id").select("log_weight", "good"), "labelled-weights")
    low, high, known, good = judged.agg(F.min("log_weight"), F.max("log_weight"), F.count("*"), F.count_if("good")).first()
    total = weighed.count()
    if good == known:
        return total
    if not good or low == high:
        return round(total * good / known)
    rank = F.floor((F.col("log_weight") - low) / (high - low) * ((1 << _RANK_BITS) - 1))
    ranks = judged.select(rank.alias("rank"))
    last = _kth_largest_rank(ranks, good)
    below = ranks.where(F.col("rank") < last).agg(F.max("rank")).first()[0]
    return weighed.where(rank >= (last if below is None else (last + below) / 2)).count()


def select_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "quality", keep_share: float | None = None, seed: int = 1) -> DataFrame:
    """Keep the documents that importance resampling draws.

    ``labels`` says for some ids whether the text is good (1) or not (0). ``keep_share`` of all
    documents is kept; by default as many as have a log weight like that of good labels. Returns one row per
    document: its id, ``n_features``, ``log_weight``, ``priority`` (log weight plus Gumbel noise
    that depends on id and seed only) and ``kept``. A text without words (NULL, empty) has the
    log weight 0; documents that tie with the last one kept are kept too; without labels of
    documents all are kept; an empty table gives no rows. Ids must be unique integers.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    known = labels.select(F.col(id_column).cast("long").alias("id"), (F.col(label_column) == 1).alias("good"))
    ratios = log_ratios(texts, known)
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) + 0.5) / float(1 << 53)
    weighed = stored(texts.mapInArrow(_weigh(ratios), "id long, n_features long, log_weight double")
                     .withColumn("priority", F.col("log_weight") - F.log(-F.log(chance))), "weights")
    low, high, total = weighed.agg(F.min("priority"), F.max("priority"), F.count("*")).first()
    wanted = _number_good(weighed, known) if keep_share is None else round(total * keep_share)
    if not total or wanted >= total or low == high:
        kept = F.lit(wanted > 0)
    elif not wanted:
        kept = F.lit(False)
    else:
        rank = F.floor((F.col("priority") - low) / (high - low) * ((1 << _RANK_BITS) - 1))
        kept = rank >= _kth_largest_rank(weighed.select(rank.alias("rank")), wanted)
    return weighed.withColumn("kept", kept).withColumnRenamed("id", id_column)


def documents_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality decision on every row of the ``documents`` table, learnt from ``labels``."""
    return select_quality(read_columns(spark, data_dir, "documents", "doc_id", "text"),
                          read_columns(spark, data_dir, "labels", "doc_id", "quality"))
