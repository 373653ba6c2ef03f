"""Near-duplicate documents by SimHash fingerprints and a self-join of binary tries.

Two fingerprints that differ in at most ``d`` of 64 bits agree on at least ``m - d`` of ``m``
segments. Every distinct fingerprint is dealt out once per choice of ``m - d`` segments, to the
trie of all fingerprints that agree with it there. Inside each such trie, pairs of nodes are
walked down together, and a pair is dropped as soon as its prefixes differ in more than ``d``
bits. Links are given as a spanning forest per trie, so that a large group of near copies costs
as many rows as it has members, not as many as it has pairs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.graph import connected_components
from tallyhouse.llm.store import read_columns, stored
from tallyhouse.llm.words import text_slices

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
_SEGMENTS_OVER_BITS = 3
_SLICE_BYTES = 4 << 20


def shingle_hashes(text: str | None, size: int, seed: int = HASH_SEED) -> list[int]:
    """XXH64 of each run of ``size`` words, A-Z in lower case; of all words if there are fewer."""
    words = (text or "").encode().lower().split()
    if not words:
        return []
    runs = zip(*(words[i:] for i in range(size))) if len(words) >= size else [words]
    return [xxhash.xxh64_intdigest(run, seed) for run in map(b" ".join, runs)]


def _fingerprint_batches(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=_SLICE_BYTES):
            hashes = [shingle_hashes(text, size) for text in part.column("text").to_pylist()]
            counts = np.array([len(x) for x in hashes], np.int64)
            prints = np.zeros(len(counts), np.uint64)
            some = np.flatnonzero(counts)
            if len(some):
                flat = np.fromiter((h for x in hashes for h in x), ">u8", int(counts.sum()))
                bits = np.unpackbits(flat.view(np.uint8).reshape(-1, 8), axis=1)
                starts = np.concatenate([[0], np.cumsum(counts[some])[:-1]])
                ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
                majority = np.packbits(ones * 2 > counts[some, None], axis=1)
                prints[some] = majority.view(">u8").ravel()
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(prints.view(np.int64))], ["id", "print"])

    return run


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``print`` (64 bits as a signed long) of every document; no words: zero."""
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")) \
        .mapInArrow(_fingerprint_batches(shingle_words), "id long, print long")


def trie_links(prints: list[int], max_bits: int) -> Iterator[tuple[int, int]]:
    """Places of all pairs of the sorted, distinct fingerprints that differ in at most ``max_bits`` bits.

    A trie node is a range of the sorted list. Bits on which a whole range agrees are compared
    in one step.
    """
    def halves(start: int, end: int, bit: int) -> tuple[int, int, int]:
        first_set = (prints[start] >> bit | 1) << bit
        return start, bisect_left(prints, first_set, start, end), end

    pairs = [(0, len(prints), 0, len(prints))]
    while pairs:
        a, b, c, d = pairs.pop()
        own = (prints[a] ^ prints[b - 1]).bit_length() if b > a else 0
        if (a, b) == (c, d):
            if own:
                a, m, b = halves(a, b, own - 1)
                pairs += [(a, m, a, m), (m, b, m, b), (a, m, m, b)]
            continue
        vary = max(own, (prints[c] ^ prints[d - 1]).bit_length())
        if ((prints[a] ^ prints[c]) >> vary).bit_count() > max_bits:
            continue
        if not vary:
            yield a, c
            continue
        a, m, b = halves(a, b, vary - 1)
        c, n, d = halves(c, d, vary - 1)
        pairs += [(i, j, k, x) for i, j in ((a, m), (m, b)) if i < j for k, x in ((c, n), (n, d)) if k < x]


def _forest(prints: list[int], nodes: list[int], max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what ``trie_links`` connects, one for each node that isn't the first of its set."""
    above = list(range(len(prints)))

    def top(i: int) -> int:
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    for i, j in trie_links(prints, max_bits):
        i, j = top(i), top(j)
        above[max(i, j)] = min(i, j)
    for i in range(len(prints)):
        if above[i] != i:
            yield nodes[i], nodes[top(i)]


def _join_tries(max_bits: int):
    """Rows sorted by trie and fingerprint to links; a trie may run over several batches."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 4), np.int64)
        for batch in batches:
            rows = np.column_stack([batch.column(c).to_numpy() for c in ("choice", "agreed", "print", "node")])
            rest = np.concatenate([rest, rows])
            starts = _starts(rest)
            if len(starts) > 1:
                yield _links(rest[:starts[-1]], starts[:-1], max_bits)
                rest = rest[starts[-1]:]
        if len(rest):
            yield _links(rest, _starts(rest), max_bits)

    return run


def _starts(rows: np.ndarray) -> np.ndarray:
    if not len(rows):
        return np.empty(0, np.int64)
    return np.concatenate([[0], np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1])


def _links(rows: np.ndarray, starts: np.ndarray, max_bits: int) -> pa.RecordBatch:
    ends = np.append(starts[1:], len(rows))
    found: list[tuple[int, int]] = []
    for start, end in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
        group = sorted((p & 0xFFFFFFFFFFFFFFFF, n) for p, n in rows[start:end, 2:].tolist())
        found += _forest([p for p, _ in group], [n for _, n in group], max_bits)
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between the nodes of distinct fingerprints (columns ``print``, ``node``)
    that connect exactly the fingerprints reachable by steps of at most ``max_bits`` bits."""
    segments = max_bits + _SEGMENTS_OVER_BITS
    edges = [64 * i // segments for i in range(segments + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
             for chosen in combinations(range(segments), segments - max_bits)]
    dealt = prints.select("print", "node", F.posexplode(F.array(*(
        F.lit(m - (1 << 64) if m >> 63 else m) for m in masks))).alias("choice", "mask"))
    tries = dealt.select(F.col("choice").cast("long"), F.col("print").bitwiseAND(F.col("mask")).alias("agreed"), "print", "node")
    return tries.repartition("choice", "agreed").sortWithinPartitions("choice", "agreed") \
        .mapInArrow(_join_tries(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of documents linked by fingerprints that differ in at most ``max_bits`` bits.

    Returns one row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id that can be reached over links, its own included. Texts without words
    (NULL, empty, white space) have the fingerprint zero and are linked like any other; an empty
    table gives no rows. Ids must be unique integers.
    """
    prints = stored(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("node")), "distinct-fingerprints")
    components = connected_components(fingerprint_links(distinct, max_bits))
    groups = distinct.join(components, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_columns(spark, data_dir, "documents", "doc_id", "text"))
