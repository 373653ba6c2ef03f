"""Exact top-k lexical search of many queries at once, by walking two trees together.

Queries (items) and documents are vectors over the queries' terms. Both are put into binary trees
whose nodes hold the largest value of every coordinate below them. The product of two nodes is
then an upper bound for all pairs below them: where it stays under the weakest k-th score of the
node's items, none of these pairs is scored. Everything else is, so the result is exact.

Items are taken in blocks of bounded size, and all documents are read for each block. Each task
keeps the best documents of its part for each item; only these lists are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.store import read_columns, stored
from tallyhouse.llm.words import split_words, text_slices, word_bytes

TOP = 10
BLOCK_ITEMS = 256
BLOCK_TERMS = 1 << 14
ITEM_LEAF = 8
DOCUMENT_LEAF = 64
BATCH_DOCUMENTS = 2048
_VECTORS = "doc_id long, n long, codes array<int>, counts array<int>"

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z in lower case.
_BYTES = np.full(256, 0x20, np.uint8)
for _first, _last in (b"09", b"az", b"\x80\xff"):
    _BYTES[_first:_last + 1] = np.arange(_first, _last + 1)
_BYTES[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in order, and the number of terms of each text (NULL: none)."""
    data, bounds = word_bytes(pc.fill_null(texts, "").cast(pa.large_string()))
    return split_words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(_BYTES[data])))


def _vectors(vocabulary: pa.Array):
    """Documents as counts of known terms; each task ends with a row (no id) of its totals.

    That row holds the number of all terms, and for each known term, then for any term, the number
    of documents with it.
    """
    size = len(vocabulary)

    def rows(ids: pa.Array, n: np.ndarray, sizes: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        return pa.RecordBatch.from_arrays([ids, pa.array(n, pa.int64()), *(
            pa.ListArray.from_arrays(ends, pa.array(values, pa.int32())) for values in (codes, counts))], ["doc_id", "n", "codes", "counts"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = np.zeros(size + 1, np.int64), 0
        for part in text_slices(batches):
            terms, counts = split_terms(part.column("text"))
            total += int(counts.sum())
            held[size] += np.count_nonzero(counts)
            codes = pc.fill_null(pc.index_in(terms, value_set=vocabulary.cast(terms.type)), -1).to_numpy()
            known = codes >= 0
            places, times = np.unique(np.repeat(np.arange(len(counts)), counts)[known] * size + codes[known], return_counts=True)
            owner, codes = places // size, places % size
            held[:size] += np.bincount(codes, minlength=size)
            sizes = np.bincount(owner, minlength=len(counts))
            some = sizes > 0
            yield rows(part.column("doc_id").filter(pa.array(some)), counts[some], sizes[some], codes, times)
        yield rows(pa.array([None], pa.int64()), np.array([total]), np.array([size + 1]), np.arange(size + 1), held)

    return run


def _halves(leaves: np.ndarray) -> list[np.ndarray]:
    """Coordinate maxima of a binary tree, level by level from the root, above the given leaves."""
    levels = [leaves]
    while len(levels[0]) > 1:
        below = levels[0]
        levels.insert(0, np.maximum(below[::2], np.concatenate([below[1::2], below[-1:]])[:len(below[::2])]))
    return levels


def _maxima(leaf: np.ndarray, codes: np.ndarray, values: np.ndarray, n_leaves: int, size: int, kind: type) -> np.ndarray:
    out = np.zeros((n_leaves, size), kind)
    np.maximum.at(out, (leaf, codes), values)
    return out


def _in_order(owner: np.ndarray, codes: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Places of the vectors when those with the same heaviest coordinate stand together."""
    heaviest = np.full(count, -1)
    order = np.lexsort((values, owner))
    heaviest[owner[order]] = codes[order]
    place = np.empty(count, np.int64)
    place[np.argsort(heaviest, kind="stable")] = np.arange(count)
    return place


class ItemTree:
    """The items' weights in leaves of a few items each, with the best documents found so far."""

    def __init__(self, owner: np.ndarray, codes: np.ndarray, weights: np.ndarray, n_items: int, size: int, top: int):
        # Doubles are exact while no score can pass 2**53; term values stay below 10**6.
        self.kind = np.float64 if np.bincount(owner, weights, n_items).max(initial=0) * 1e6 < 2**53 else np.int64
        self.size, self.top = size, top
        place = _in_order(owner, codes, weights, n_items)
        self.items = np.argsort(place)
        leaf = place[owner] // ITEM_LEAF
        n_leaves = -(-n_items // ITEM_LEAF)
        self.levels = _halves(_maxima(leaf, codes, weights, n_leaves, size, self.kind))
        self.leaves = []
        for k in range(n_leaves):
            mine = leaf == k
            columns, column = np.unique(codes[mine], return_inverse=True)
            matrix = np.zeros((min(ITEM_LEAF, n_items - k * ITEM_LEAF), len(columns)), self.kind)
            matrix[place[owner[mine]] - k * ITEM_LEAF, column] = weights[mine]
            self.leaves.append((columns, matrix))
        self.scores = np.zeros((n_items, top), np.int64)  # by place, best first; 0: no document yet
        self.documents = np.full((n_items, top), np.iinfo(np.int64).max)

    def weakest(self) -> list[np.ndarray]:
        """The weakest k-th score below each node, by level."""
        starts = np.arange(0, len(self.scores), ITEM_LEAF)
        levels = [np.minimum.reduceat(self.scores[:, -1], starts)]
        while len(levels[0]) > 1:
            levels.insert(0, np.minimum.reduceat(levels[0], np.arange(0, len(levels[0]), 2)))
        return levels

    def search(self, ids: np.ndarray, owner: np.ndarray, codes: np.ndarray, values: np.ndarray) -> None:
        """Take the best of these documents into the lists."""
        place = _in_order(owner, codes, values, len(ids))
        ids = ids[np.argsort(place)]
        row = place[owner]
        n_leaves = -(-len(ids) // DOCUMENT_LEAF)
        documents = _halves(_maxima(row // DOCUMENT_LEAF, codes, values, n_leaves, self.size, self.kind))
        weakest = self.weakest()
        live = np.ones((1, 1), bool)
        for depth in range(max(len(self.levels), len(documents))):
            a, b = min(depth, len(self.levels) - 1), min(depth, len(documents) - 1)
            if depth:  # the children of pairs that are still alive
                up = [np.arange(len(levels[k])) // (2 if depth < len(levels) else 1) for levels, k in ((self.levels, a), (documents, b))]
                live = live[np.ix_(*up)]
            some_items, some_documents = live.any(axis=1), live.any(axis=0)
            bounds = np.zeros(live.shape, self.kind)
            bounds[np.ix_(some_items, some_documents)] = self.levels[a][some_items] @ documents[b][some_documents].T
            live &= (bounds >= weakest[a][:, None]) & (bounds > 0)
        order = np.argsort(row, kind="stable")
        row, codes, values = row[order], codes[order], values[order]
        ends = np.searchsorted(row, np.arange(n_leaves + 1) * DOCUMENT_LEAF)
        for k in np.argsort(-bounds.max(axis=0), kind="stable"):
            if live[:, k].any():
                first, mine = k * DOCUMENT_LEAF, slice(ends[k], ends[k + 1])
                dense = np.zeros((min(DOCUMENT_LEAF, len(ids) - first), self.size), self.kind)
                dense[row[mine] - first, codes[mine]] = values[mine]
                for leaf in np.flatnonzero(live[:, k]):
                    self._score(leaf, bounds[leaf, k], dense, ids[first:first + DOCUMENT_LEAF])

    def _score(self, leaf: int, bound: float, dense: np.ndarray, ids: np.ndarray) -> None:
        columns, weights = self.leaves[leaf]
        start = leaf * ITEM_LEAF
        if bound < self.scores[start:start + len(weights), -1].min():  # the lists may be better by now
            return
        scores = (weights @ dense[:, columns].T).astype(np.int64)
        good = (scores > 0) & (scores >= self.scores[start:start + len(weights), -1:])
        for i in np.flatnonzero(good.any(axis=1)):
            found = np.concatenate([self.scores[start + i], scores[i, good[i]]])
            documents = np.concatenate([self.documents[start + i], ids[good[i]]])
            best = np.lexsort((documents, -found))[:self.top]
            self.scores[start + i], self.documents[start + i] = found[best], documents[best]


def _searches(make_tree, item_ids: np.ndarray, documents: int, terms: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = make_tree()
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_DOCUMENTS):
                part = batch.slice(at, BATCH_DOCUMENTS)
                n, sizes = part.column("n").to_numpy(), pc.list_value_length(part.column("codes")).to_numpy()
                if int(n.max()) * 75 * documents >= 1 << 63:
                    n = n.astype(object)
                spread = np.repeat((25 + 75 * n * documents // terms).astype(np.int64), sizes)
                times = part.column("counts").flatten().to_numpy().astype(np.int64)
                tree.search(part.column("doc_id").to_numpy(), np.repeat(np.arange(len(n)), sizes), part.column("codes").flatten().to_numpy(),
                            1_000_000_000 * times // (1000 * times + 8 * spread))
        place, rank = np.nonzero(tree.scores)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
            item_ids[tree.items[place]], tree.documents[place, rank], tree.scores[place, rank])], ["item_id", "doc_id", "score"])

    return run


def _search_block(documents: DataFrame, items: pa.Table, top: int) -> DataFrame:
    """The best documents of each task for each item of one block."""
    terms, counts = split_terms(items.column("text").combine_chunks())
    vocabulary = terms.unique()
    size = len(vocabulary)
    places, times = np.unique(np.repeat(np.arange(len(counts)), counts) * size + pc.index_in(terms, value_set=vocabulary).to_numpy(), return_counts=True)
    owner, codes = places // size, places % size

    vectors = stored(documents.mapInArrow(_vectors(vocabulary), _VECTORS), "term-vectors")
    totals = vectors.where("doc_id IS NULL")
    n_terms = totals.agg(F.sum("n")).first()[0] or 0
    held = np.zeros(size + 1, np.int64)
    for code, documents_with in totals.select(F.explode(F.arrays_zip("codes", "counts")).alias("x")).groupBy("x.codes").agg(F.sum("x.counts")).collect():
        held[code] = documents_with
    n_documents = int(held[size])
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(x) + 1))) for x in held[:size]], np.int64)[codes] * times
    run = _searches(lambda: ItemTree(owner, codes, weights, items.num_rows, size, top), items.column("item_id").to_numpy(), n_documents, n_terms)
    return vectors.where("doc_id IS NOT NULL").mapInArrow(run, "item_id long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents (``doc_id``, ``text``) for each item (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, scores above 0 only, equal ones
    by smaller document id. A term that df of N documents hold weighs floor(1000 ln((2N+2)/(2df+1)));
    its occurrences in a document count with saturation, less in longer documents. Repeated terms
    of an item count repeatedly. Texts that are NULL or have no term match nothing. Rows without an
    id are left out; of items with the same id the smallest text counts. Without documents or
    items there are no rows.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    items = items.where("item_id IS NOT NULL").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    items = stored(items.where("text IS NOT NULL"), "items")
    # With its separator a term takes about eight bytes of text.
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-count // BLOCK_ITEMS), -(-size // (8 * BLOCK_TERMS)))
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").toArrow()
        if part.num_rows:
            found.append(_search_block(documents, part, top))
    if not found:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each item of the ``benchmark`` table."""
    return search(read_columns(spark, data_dir, "documents", "doc_id", "text"), read_columns(spark, data_dir, "benchmark", "item_id", "text"))
