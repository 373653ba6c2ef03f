"""Text probabilities under a hashed maximum-entropy language model.

The probability of a token is that of its class given the words before it, times that of the token
within its class. The first factor is a softmax over hashed features: the last word, the last two,
and the words two and three places back on their own. The second one comes from token counts.

Weights are trained by distributed gradient updates: in each round every task takes steps over its
own documents, starting from the common weights, and the results are averaged. Weights and class
totals have a fixed size. Token counts grow with the corpus and never leave the cluster: where a
text needs them, they are joined to the documents in which a word occurs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.store import read_columns, stored
from tallyhouse.llm.words import hash_words, mixed, split_words, text_slices, word_bytes

CLASSES = 32
BUCKETS = 1 << 14
ROUNDS = 2
STEP = 0.5
_FEATURES = 4
_CHUNK = 1 << 13
_END = np.uint64(1)  # stands for the end of a text where word hashes are listed
_WEIGHT_BLOCKS = 64
_SLICE_BYTES = 4 << 20


class _Tokens:
    """The tokens of some texts: hashes, classes, and the text that each belongs to."""

    def __init__(self, texts: pa.Array):
        words, counts = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
        self.counts = counts + 1
        ends = np.cumsum(self.counts) - 1
        word = np.ones(int(self.counts.sum()), bool)
        word[ends] = False
        self.hashes = np.full(len(word), _END)
        self.hashes[word] = hash_words(words)
        # Words with the same last two bytes share a class; the end has one of its own.
        data, bounds = word_bytes(words)
        last = data[bounds[1:] - 1].astype(np.uint64)
        second = np.where(np.diff(bounds) > 1, data[np.maximum(bounds[1:] - 2, 0)], 0).astype(np.uint64)
        self.classes = np.zeros(len(word), np.int64)
        self.classes[word] = (mixed(last * np.uint64(256) + second) % np.uint64(CLASSES - 1)).astype(np.int64) + 1
        self.docs = np.repeat(np.arange(len(counts)), self.counts)

    def features(self) -> np.ndarray:
        """The weight rows of each token's context: one line for each kind of feature."""
        place = np.arange(len(self.docs)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        one, two, three = (np.where(place >= back, np.roll(self.hashes, back), np.uint64(0)) for back in (1, 2, 3))
        rows = [one + np.uint64(11), one * np.uint64(3) + two * np.uint64(5) + np.uint64(13), two + np.uint64(17), three + np.uint64(19)]
        return np.stack([(mixed(row) % np.uint64(BUCKETS)).astype(np.intp) for row in rows])


def _occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each distinct token of a run of texts: how often it is trained on, and where it occurs."""
    for part in text_slices(batches):
        tokens = _Tokens(part.column("text"))
        # Sorted by hash, then by place, which the low bits hold. Words whose hashes differ in those bits
        # alone may alternate; they then have several rows, which add up like those of other texts.
        bits = np.uint64(len(tokens.hashes).bit_length())
        order = np.sort((tokens.hashes >> bits << bits) | np.arange(len(tokens.hashes), dtype=np.uint64))
        order = (order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.intp)
        word, doc = tokens.hashes[order], tokens.docs[order]
        first = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (doc[1:] != doc[:-1])]))
        times = np.diff(np.append(first, len(word)))
        word, doc = word[first], doc[first]
        starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        trained = ~part.column("held_out").to_numpy(zero_copy_only=False)[doc]
        offsets = pa.array(np.append(starts, len(word)), pa.int32())
        yield pa.RecordBatch.from_arrays([
            pa.array(word[starts].view(np.int64)), pa.array(tokens.classes[order][first][starts].astype(np.int32)),
            pa.array(np.add.reduceat(times * trained, starts)),
            pa.ListArray.from_arrays(offsets, part.column("id").take(pa.array(doc))),
            pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32)))], ["token", "class", "trained", "docs", "times"])


def _sum_by_document(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up log10(count + 1) over each document's tokens, as far as they are in these rows."""
    for batch in batches:
        if not batch.num_rows:
            continue
        count = batch.column("count").to_numpy()
        lists = batch.column("docs")
        sizes = pc.list_value_length(lists).to_numpy()
        docs, place = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        times = batch.column("times").flatten().to_numpy()
        logs = np.bincount(place, np.repeat(np.log10(count + 1.0), sizes) * times, len(docs))
        known = np.bincount(place, np.repeat(count > 0, sizes) * times, len(docs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(logs), pa.array(known)], ["id", "logs", "n_known"])


def _scores(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The score of each class (row) for each token (column), less the token's largest one."""
    # Weight rows are below BUCKETS by construction; clipping spares a check of each.
    scores = weights.take(rows[0], axis=0, mode="clip") + bias
    for of_kind in rows[1:]:
        scores += weights.take(of_kind, axis=0, mode="clip")
    scores = np.ascontiguousarray(scores.T)  # sums over classes are then sums of whole rows
    return scores - scores.max(axis=0)


def _distinct(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct weight rows, and the place of each given one among them."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")  # numpy sorts 16 bits by radix
    ordered = rows[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    place = np.empty(len(rows), np.int64)
    place[order] = np.cumsum(first) - 1
    return ordered[first], place


def _train(start: np.ndarray, bias: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, seen = start.copy(), np.zeros(BUCKETS)
        for part in text_slices(batches, max_bytes=_SLICE_BYTES):
            tokens = _Tokens(part.column("text"))
            features = tokens.features()
            for at in range(0, features.shape[1], _CHUNK):
                rows, classes = features[:, at:at + _CHUNK], tokens.classes[at:at + _CHUNK]
                gradient = np.exp(_scores(weights, bias, rows))
                gradient /= gradient.sum(axis=0)
                gradient[classes, np.arange(len(classes))] -= 1
                touched, place = _distinct(rows.ravel())
                sizes = np.bincount(place).astype(np.float32)
                sums = np.array([np.bincount(place, np.tile(of_class, _FEATURES)) for of_class in gradient], np.float32)
                weights[touched] -= (sums * (STEP / (sizes + 4))).T
                seen[touched] += sizes
        size = BUCKETS // _WEIGHT_BLOCKS
        moved = ((weights - start) * seen[:, None]).astype(np.float32)
        blocks = range(_WEIGHT_BLOCKS) if seen.any() else ()
        yield pa.RecordBatch.from_arrays([
            pa.array(list(blocks), pa.int32()), pa.array([moved[b * size:(b + 1) * size].tobytes() for b in blocks], pa.binary()),
            pa.array([seen[b * size:(b + 1) * size].tobytes() for b in blocks], pa.binary())], ["block", "moved", "seen"])

    return run


def _add_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for block, moved, seen in zip(*(batch.column(i).to_pylist() for i in range(3))):
            values = np.frombuffer(moved, np.float32).astype(np.float64), np.frombuffer(seen)
            totals[block] = tuple(a + b for a, b in zip(totals[block], values)) if block in totals else values
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), *(
        pa.array([total[i].tobytes() for total in totals.values()], pa.binary()) for i in (0, 1))], ["block", "moved", "seen"])


def train(texts: DataFrame, bias: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Class weights from all ``text`` rows; each round takes its share of them, by ``id``."""
    weights = np.zeros((BUCKETS, CLASSES), np.float32)
    size = BUCKETS // _WEIGHT_BLOCKS
    for turn in range(rounds):
        share = texts.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == turn).select("text")
        schema = "block int, moved binary, seen binary"
        for block, moved, seen in share.mapInArrow(_train(weights, bias), schema) \
                .repartition(_WEIGHT_BLOCKS, "block").mapInArrow(_add_blocks, schema).collect():
            mean = np.frombuffer(moved).reshape(size, CLASSES) / np.maximum(np.frombuffer(seen), 1)[:, None]
            weights[block * size:(block + 1) * size] += mean
    return weights


def _score(weights: np.ndarray, bias: np.ndarray, class_logs: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=_SLICE_BYTES):
            tokens = _Tokens(part.column("text"))
            features, logs = tokens.features(), np.empty(len(tokens.docs))
            for at in range(0, len(logs), _CHUNK):
                classes = tokens.classes[at:at + _CHUNK]
                scores = _scores(weights, bias, features[:, at:at + _CHUNK])
                found = scores[classes, np.arange(len(classes))] - np.log(np.exp(scores).sum(axis=0))
                logs[at:at + _CHUNK] = found / np.log(10) - class_logs[classes]
            yield pa.RecordBatch.from_arrays([
                part.column("id"), part.column("held_out"), pa.array(tokens.counts),
                pa.array(np.bincount(tokens.docs, logs, part.num_rows))], ["id", "held_out", "n_tokens", "context"])

    return run


def text_scores(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text with a model of those for which ``held_out`` is false.

    Tokens are words with A-Z in lower case and one end per text. Returns one row per document:
    its id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed token counts alone) and ``score`` (that of the
    model). NULL and empty texts are an end only; an empty table gives no rows. Ids must be
    unique integers.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), held_out.alias("held_out"))
    found = stored(texts.mapInArrow(_occurrences, "token long, class int, trained long, docs array<long>, times array<int>"), "occurrences")
    counts = stored(found.groupBy("token").agg(F.sum("trained").alias("count"), F.first("class").alias("class")), "token-counts")
    mass = np.ones(CLASSES)  # of each class: its tokens, one more for each distinct one, and one for all unseen ones
    total = distinct = 0
    for kind, tokens, types in counts.where("count > 0").groupBy("class").agg(F.sum("count"), F.count("*")).collect():
        mass[kind] += tokens + types
        total, distinct = total + tokens, distinct + types
    bias = np.log(mass / mass.sum()).astype(np.float32)
    weights = train(texts.where("NOT held_out"), bias)

    by_count = found.select("token", "docs", "times").join(counts.select("token", "count"), "token") \
        .select("count", "docs", "times").mapInArrow(_sum_by_document, "id long, logs double, n_known long") \
        .groupBy("id").agg(F.sum("logs").alias("logs"), F.sum("n_known").alias("n_known"))
    scored = texts.mapInArrow(_score(weights, bias, np.log10(mass)), "id long, held_out boolean, n_tokens long, context double")
    return scored.join(by_count, "id").select(
        F.col("id").alias(id_column), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("logs") + F.col("context")).alias("score"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table; about one document in seven is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return text_scores(read_columns(spark, data_dir, "documents", "doc_id", "text"), held_out)
