"""Removal of long passages that repeat across documents, over a compacted de Bruijn graph.

Every run of ``window`` words is an edge of a de Bruijn graph over the corpus. A passage repeats
where an edge occurs in several documents. To find such edges without shuffling all of them,
each edge is filed under its anchor: the run of ``ANCHOR_WORDS`` words inside it with the
smallest hash, which depends on the edge's words alone. About one word in twenty starts an anchor.

* An anchor found in one document only belongs to edges that repeat nowhere: they end there.
* An anchor whose surroundings are the same wherever it occurs lies on a nonbranching path: all
  edges filed under it occur in the same documents, so the path is compacted to one row that
  names its source, the document with the smallest id.
* Around the remaining anchors paths branch. Only there are edges joined one by one.

The result says for every edge of a document whether a document with a smaller id has it too, and
the coordinates of those edges give the spans to cut. An edge is identified by 96 bits of hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.store import read_columns, stored
from tallyhouse.llm.words import SequenceHashes, hash_words, split_words, text_slices

WINDOW_WORDS = 50
ANCHOR_WORDS = 12
_PLACE_BITS = np.uint64(26)
_SLICE_BYTES = 4 << 20


class _Edges:
    """All edges of a run of documents, each with its anchor."""

    def __init__(self, texts: pa.Array, window: int):
        self.words, self.counts = split_words(texts)
        self.ends = np.cumsum(self.counts)
        hashes = SequenceHashes(hash_words(self.words))
        self.edge_hashes = hashes.windows(window)
        doc_of_word = np.repeat(np.arange(len(self.counts)), self.counts)
        same = doc_of_word[:len(self.edge_hashes)] == doc_of_word[window - 1:] if len(self.edge_hashes) else np.empty(0, bool)
        self.starts = np.flatnonzero(same)
        self.docs = doc_of_word[self.starts]
        runs = hashes.windows(ANCHOR_WORDS)
        # The low bits hold the place, so that the minimum also says where it is, the first of equals.
        places = np.arange(len(runs), dtype=np.uint64)
        order = (runs >> _PLACE_BITS << _PLACE_BITS) | (places & np.uint64((1 << 26) - 1))
        low = _sliding_minimum(order, window - ANCHOR_WORDS + 1)[self.starts] if len(self.starts) else order[:0]
        offset = ((low & np.uint64((1 << 26) - 1)).astype(np.int64) - self.starts) % (1 << 26)
        self.anchor_places = self.starts + offset
        self.anchors = runs[self.anchor_places]
        self._hashes, self._window = hashes, window

    def surroundings(self, places: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """A hash of all words that edges filed under the anchor at each place can hold."""
        first = np.maximum(places + ANCHOR_WORDS - self._window, (self.ends - self.counts)[docs])
        return self._hashes.stretches(first, np.minimum(places + self._window, self.ends[docs]))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:span - width], values[width - span:]) if span < width else values


def _find_anchors(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=_SLICE_BYTES):
            edges = _Edges(part.column("text"), window)
            places, first = np.unique(edges.anchor_places, return_index=True)
            docs = edges.docs[first]
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(docs)), pa.array(edges.anchors[first].view(np.int64)),
                 pa.array(edges.surroundings(places, docs).view(np.int64))], ["id", "anchor", "around"])

    return run


def _covered(starts: np.ndarray, n_words: int, window: int) -> np.ndarray:
    """Which of a document's words lie in an edge that starts at one of ``starts``."""
    steps = np.zeros(n_words + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + window, -1)
    return np.cumsum(steps[:-1]) > 0


def _kept(words: list[bytes], starts: np.ndarray, window: int) -> tuple[int, bytes]:
    """The number of removed words, and the others joined by single spaces."""
    if not len(starts):
        return 0, b" ".join(words)
    gone = _covered(starts, len(words), window)
    return int(gone.sum()), b" ".join(w for w, out in zip(words, gone.tolist()) if not out)


_SETTLED = "id long, n_words long, n_removed long, kept_sha256 string, kept string"
_EDGES = "text string, known array<int>, starts array<int>, edges array<long>, checks array<int>"


def _settle(window: int, with_text: bool):
    """Finish documents that compacted paths decide; for the others give the edges still to be joined."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=_SLICE_BYTES):
            rows = []
            shared = part.column("shared")
            some = np.flatnonzero(shared.is_valid().to_numpy(zero_copy_only=False))
            edges = _Edges(part.column("text").take(pa.array(some)), window)
            bounds = np.searchsorted(edges.docs, np.arange(len(some) + 1))
            index_of = {int(doc): i for i, doc in enumerate(some)}
            for i, (doc, text) in enumerate(zip(part.column("id").to_pylist(), part.column("text").to_pylist())):
                words = (text or "").encode().split()
                known = starts = np.empty(0, np.int64)
                if (j := index_of.get(i)) is not None:
                    own = slice(bounds[j], bounds[j + 1])
                    path = shared[i].values
                    anchors = path.field("anchor").to_numpy().view(np.uint64)
                    sources = path.field("source").to_numpy(zero_copy_only=False)
                    order = np.argsort(anchors)
                    at = order[np.minimum(np.searchsorted(anchors, edges.anchors[own], sorter=order), len(order) - 1)]
                    found = anchors[at] == edges.anchors[own]
                    branches = path.field("branches").to_numpy(zero_copy_only=False)[at]
                    begin = edges.ends[j] - edges.counts[j]
                    known = edges.starts[own][found & ~branches & (sources[at] < doc)] - begin
                    starts = edges.starts[own][found & branches]
                if len(starts):
                    rows.append((doc, len(words), None, None, None, text, known.tolist(), (starts - begin).tolist(),
                                 edges.edge_hashes[starts].view(np.int64).tolist(),
                                 edges.anchors[own][found & branches].astype(np.uint32).view(np.int32).tolist()))
                else:
                    removed, kept = _kept(words, known, window)
                    rows.append((doc, len(words), removed, hashlib.sha256(kept).hexdigest(),
                                 kept.decode() if with_text and removed else None, text if with_text and not removed else None,
                                 None, None, None, None))
            columns = list(zip(*rows))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.list_(pa.int32()),
                     pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32())]
            names = ["id", "n_words", "n_removed", "kept_sha256", "kept", "text", "known", "starts", "edges", "checks"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run


def _cut(window: int):
    """Finish the documents whose edges had to be joined."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=_SLICE_BYTES):
            rows = []
            for row in part.to_pylist():
                words = row["text"].encode().split()
                starts = np.array(row["known"] + (row["repeated"] or []), np.int64)
                removed, kept = _kept(words, starts, window)
                rows.append((row["id"], len(words), removed, hashlib.sha256(kept).hexdigest(),
                             kept.decode() if removed else row["text"]))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["id", "n_words", "n_removed", "kept_sha256", "kept"])

    return run


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    window: int = WINDOW_WORDS, with_text: bool = True) -> DataFrame:
    """Cut every word that lies in a run of ``window`` words which a document with a smaller id has too.

    Returns one row per document: its id, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept
    words joined by one space) and, if ``with_text``, ``kept``: the text as it was if nothing is
    cut, else the kept words joined by one space. Whether a run repeats is judged on the input,
    not on what is left of it. A run that repeats inside one document only is kept. NULL and
    empty texts have no words and stay as they are; an empty table gives no rows. Ids must be
    unique integers.
    """
    if window < 2 * ANCHOR_WORDS:
        raise ValueError(f"window must be at least {2 * ANCHOR_WORDS} words")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    anchors = stored(texts.mapInArrow(_find_anchors(window), "id long, anchor long, around long"), "anchors")
    # Sources are stored, so that both sides of their joins are dealt out anew and Spark can split
    # the rows of a very common passage.
    paths = stored(anchors.groupBy("anchor").agg(
        F.min("id").alias("source"), F.max("id").alias("last"),
        (F.min("around") != F.max("around")).alias("branches")).where("source < last").drop("last"), "paths")
    shared = anchors.select("id", "anchor").join(paths, "anchor") \
        .groupBy("id").agg(F.collect_set(F.struct("anchor", "source", "branches")).alias("shared"))
    settled = stored(texts.join(shared, "id", "left").mapInArrow(_settle(window, with_text), f"{_SETTLED}, {_EDGES}"), "settled")

    open_docs = settled.where("starts IS NOT NULL")
    edges = open_docs.select("id", F.explode(F.arrays_zip("starts", "edges", "checks")).alias("e")) \
        .select("id", "e.starts", "e.edges", "e.checks")
    sources = stored(edges.groupBy("edges", "checks").agg(F.min("id").alias("source"), F.max("id").alias("last"))
                     .where("source < last").drop("last"), "edge-sources")
    repeated = edges.join(sources, ["edges", "checks"]).where("id > source") \
        .groupBy("id").agg(F.collect_list("starts").alias("repeated"))
    cut = open_docs.select("id", "text", "known").join(repeated, "id", "left") \
        .mapInArrow(_cut(window), _SETTLED)
    done = settled.where("starts IS NULL").select("id", "n_words", "n_removed", "kept_sha256", F.coalesce("kept", "text").alias("kept"))
    result = done.unionByName(cut).withColumnRenamed("id", id_column)
    return result if with_text else result.drop("kept")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each text of the whole ``documents`` table, as word counts and a digest."""
    return without_repeats(read_columns(spark, data_dir, "documents", "doc_id", "text"), with_text=False)
