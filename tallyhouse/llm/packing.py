"""Packing of documents into training sequences by a grouping genetic algorithm on islands.

Texts are tokenized once; from then on only piece lengths move. A document longer than a sequence
is cut so that all its pieces but the first fill sequences of their own. The other pieces are
dealt into blocks of bounded size. For each block several islands evolve packings: a crossover
injects whole well-filled sequences of one parent into another, sequences that hold one of their
documents a second time are dissolved, and the documents set free take the places of smaller ones
until the rest is small enough to be put where it fits best.
After an epoch the best packing of each island moves on to the next island of its block.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.store import read_columns, stored
from tallyhouse.llm.token_ids import token_ids
from tallyhouse.llm.vocabulary import default_path
from tallyhouse.llm.words import text_slices

SEQUENCE_TOKENS = 2048
END_ID = 0
BLOCK_PIECES = 8192
ISLANDS = 3
EPOCHS = 2
CHILDREN = 12
_SLICE_BYTES = 8 << 20

Bins = list[list[int]]


def _measure(vocabulary: str, capacity: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(vocabulary)
        end = np.array([END_ID], np.uint32).tobytes()
        for part in text_slices(batches, max_bytes=_SLICE_BYTES):
            totals, sums = [], []
            for ids in encoder.batch(part.column("text")):
                data = ids.astype("<u4", copy=False).tobytes() + end
                total = len(data) // 4
                first = total % capacity or capacity
                cuts = [0, *range(first * 4, len(data) + 1, capacity * 4)]
                totals.append(total)
                sums.append([zlib.crc32(data[a:b]) for a, b in zip(cuts, cuts[1:])])
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(totals, pa.int64()), pa.array(sums, pa.list_(pa.int64()))],
                                             ["id", "tokens", "sums"])

    return run


def best_fit(sizes: list[int], items: Iterable[int], bins: Bins, capacity: int) -> Bins:
    """Put each item into the fullest bin that still has room for it, or into a new one."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room r
    for i, members in enumerate(bins):
        room = capacity - sum(map(sizes.__getitem__, members))
        by_room[room].append(i)
        rooms |= 1 << room
    for item in items:
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            i = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[i].append(item)
        else:
            room, i = capacity, len(bins)
            bins.append([item])
        by_room[room - size].append(i)
        rooms |= 1 << (room - size)
    return bins


def refill(sizes: list[int], free: Iterable[int], bins: Bins, capacity: int) -> Bins:
    """Put the ``free`` items into the bins, or into new ones.

    First they change places with smaller items wherever that fills a bin better. What is left
    over are small items, which best-fit puts into the remaining gaps.
    """
    waiting: dict[int, list[int]] = {}
    present = 0  # bit s is set if an item of size s waits

    def wait(item: int) -> None:
        nonlocal present
        waiting.setdefault(sizes[item], []).append(item)
        present |= 1 << sizes[item]

    for item in free:
        wait(item)
    for members in bins:
        room = capacity - sum(map(sizes.__getitem__, members))
        while room:
            gain, place = max(((present >> sizes[m] + 1 & (1 << room) - 1).bit_length(), i) for i, m in enumerate(members))
            if not gain:
                break
            smaller = members[place]
            size = sizes[smaller] + gain
            members[place] = waiting[size].pop()
            if not waiting[size]:
                present ^= 1 << size
            wait(smaller)
            room -= gain
    left = sorted((item for items in waiting.values() for item in items), key=lambda item: -sizes[item])
    return best_fit(sizes, left, bins, capacity)


def crossover(sizes: list[int], giver: Bins, taker: Bins, share: float, capacity: int, rng: random.Random) -> Bins:
    """A child of ``taker`` that holds whole well-filled bins of ``giver``."""
    fills = [sum(map(sizes.__getitem__, members)) for members in giver]
    well = sorted(range(len(giver)), key=lambda i: (-fills[i], rng.random()))[:max(1, int(len(giver) * share))]
    child = [list(giver[i]) for i in well]
    taken = {item for members in child for item in members}
    free = []
    for members in taker:
        if taken.isdisjoint(members):
            child.append(list(members))
        else:
            free += [item for item in members if item not in taken]
    return refill(sizes, free, child, capacity)


def fitness(sizes: list[int], bins: Bins) -> tuple[int, int]:
    """Fewer bins are better; among equals, those that leave the spare room in few bins."""
    return -len(bins), sum(sum(map(sizes.__getitem__, members)) ** 2 for members in bins)


def evolve(sizes: list[int], elites: list[Bins], capacity: int, children: int, seed: int) -> Bins:
    """The best packing that an island finds, starting from ``elites`` and packings in random order.

    It stops early when no packing can have fewer bins. Half way, a packing of the largest items
    first joins the others, so the result is never worse than that.
    """
    rng = random.Random(seed)
    least = -(-sum(sizes) // capacity)
    people = [*elites]
    while len(people) < 4:
        people.append(best_fit(sizes, rng.sample(range(len(sizes)), len(sizes)), [], capacity))
    ranked = sorted(((fitness(sizes, bins), i, bins) for i, bins in enumerate(people)), reverse=True)
    for n in range(children):
        if -ranked[0][0][0] == least:
            break
        if n == children // 2:
            child = best_fit(sizes, sorted(range(len(sizes)), key=lambda i: -sizes[i]), [], capacity)
        else:
            giver, taker = rng.sample(ranked, 2)
            child = crossover(sizes, giver[2], taker[2], rng.uniform(0.2, 0.9), capacity, rng)
        ranked = sorted([*ranked, (fitness(sizes, child), -n - 1, child)], reverse=True)[:len(people)]
    return ranked[0][2]


def _as_bins(numbers: list[int]) -> Bins:
    bins: Bins = [[] for _ in range(max(numbers) + 1)]
    for item, number in enumerate(numbers):
        bins[number].append(item)
    return bins


def _island(capacity: int, children: int, epoch: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                sizes = row["sizes"]
                bins = evolve(sizes, [_as_bins(x) for x in row["elites"]], capacity, children,
                              hash((row["block"], row["island"], epoch)))
                numbers = [0] * len(sizes)
                for number, members in enumerate(bins):
                    for item in members:
                        numbers[item] = number
                rows.append((row["block"], row["island"], *fitness(sizes, bins), numbers))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["block", "island", "fewest", "even", "packing"])

    return run


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, block_pieces: int = BLOCK_PIECES,
         islands: int = ISLANDS, epochs: int = EPOCHS, children: int = CHILDREN) -> DataFrame:
    """Put every piece (``id``, ``length`` up to ``capacity``) into a bin.

    Returns ``id``, ``length``, ``block``, ``bin`` and ``offset``, gapless from 0 in each bin.
    """
    blocks = max(1, -(-pieces.count() // block_pieces))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    dealt = stored(pieces.groupBy(block.alias("block")).agg(F.sort_array(F.collect_list(F.struct("id", "length"))).alias("pieces")), "packing-blocks")
    number = F.explode(F.sequence(F.lit(0), F.lit(islands - 1)))
    elites = None
    for epoch in range(epochs):
        start = dealt.select("block", F.col("pieces.length").alias("sizes"), number.alias("island"))
        if elites is None:
            start = start.withColumn("elites", F.array().cast("array<array<int>>"))
        else:  # an island goes on from its own best packing and that of the island before it
            near = F.filter("best", lambda x: x.island.isin(F.col("island"), F.pmod(F.col("island") - 1, F.lit(islands))))
            start = start.join(elites, "block").withColumn("elites", F.transform(near, lambda x: x.packing)).drop("best")
        evolved = stored(start.repartition(min(blocks * islands, 10_000)).mapInArrow(
            _island(capacity, children, epoch), "block long, island int, fewest long, even long, packing array<int>"), "packings")
        elites = evolved.groupBy("block").agg(F.collect_list(F.struct("fewest", "even", "island", "packing")).alias("best"))
    best = elites.select("block", F.array_max("best").packing.alias("bins"))
    placed = dealt.join(best, "block").select("block", F.explode(F.arrays_zip(
        F.col("pieces.id").alias("id"), F.col("pieces.length").alias("length"), F.col("bins").alias("bin"))).alias("p"))
    sums = "sum(length) OVER (PARTITION BY block, bin ORDER BY id ROWS UNBOUNDED PRECEDING) - length"
    return placed.select("block", "p.id", "p.length", "p.bin").withColumn("offset", F.expr(sums))


def packed_sequences(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
                     capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Places of all documents in as few sequences of at most ``capacity`` tokens as can be found.

    A document is its token ids and one end id, so a NULL or empty text has one token. Returns
    one row per piece: the document's id, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` of its little-endian 32-bit ids, ``sequence_id`` and
    ``offset`` (tokens of the sequence before it). An empty table gives no rows. Ids must be
    unique integers.
    """
    measured = stored(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
                      .mapInArrow(_measure(vocabulary, capacity), "id long, tokens long, sums array<long>"), "measured")
    first = F.pmod(F.col("tokens") - 1, F.lit(capacity)) + 1
    placed = pack(measured.select("id", first.cast("int").alias("length")).where(F.col("length") < capacity), capacity)

    def row(piece: Column, start: Column, length: Column, crc: Column, sequence: Column, offset: Column) -> list[Column]:
        return [F.col("id").alias(id_column), piece.cast("int").alias("piece"), start.cast("long").alias("start"),
                length.cast("long").alias("length"), crc.alias("ids_crc32"), sequence.cast("long").alias("sequence_id"),
                offset.cast("long").alias("offset")]

    # Even numbers for packed sequences, odd ones for those that one piece fills.
    shared = placed.join(measured.select("id", F.col("sums")[0].alias("crc")), "id").select(
        *row(F.lit(0), F.lit(0), F.col("length"), F.col("crc"), (F.col("block") * (1 << 20) + F.col("bin")) * 2, F.col("offset")))
    full = measured.select("id", first.alias("first"), F.posexplode("sums").alias("piece", "crc")) \
        .where((F.col("piece") > 0) | (F.col("first") == capacity)) \
        .withColumn("n", F.monotonically_increasing_id())
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("first") + (F.col("piece") - 1) * capacity)
    return shared.unionByName(full.select(*row(F.col("piece"), start, F.lit(capacity), F.col("crc"), F.col("n") * 2 + 1, F.lit(0))))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of the whole ``documents`` table."""
    return packed_sequences(read_columns(spark, data_dir, "documents", "doc_id", "text"), default_path("byte_bpe_50k.json"))
