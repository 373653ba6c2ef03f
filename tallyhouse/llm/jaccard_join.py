"""Documents linked by the Jaccard similarity of their word shingles, with several global token orders.

Two sets that are similar enough share some of their first tokens under *every* order of all
tokens. Under the first order, by hash, and then under a second, rare tokens first, each set deals
out its first tokens, and only sets that share enough of them with other sets go on. Under further
orders pairs are struck out, and what is left after all orders is compared in full.

Pairs never become rows. Sets with a common token are gathered under their smallest document;
such a group is cut into blocks, and each task compares two blocks and returns one link for each
set that it could connect, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.graph import connected_components
from tallyhouse.llm.store import read_columns, stored
from tallyhouse.llm.words import SequenceHashes, hash_words, mixed, split_words, text_slices

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Blocks of a group hold about so many sets, or so many tokens if that is less.
BLOCK_SETS = 256
BLOCK_TOKENS = 1 << 20
_ORDER_SEEDS = (0x632BE59BD9B4E019, 0xD1342543DE82EF95, 0x2545F4914F6CDD1D)
_COLUMNS = 1 << 13
_SLICE_BYTES = 4 << 20
# The first tokens are this part of a set longer than needed to share one with each similar set,
# so that they share as many more.
_SPARE = 10
_SPOTS = 1 << 22
_SLOT_SHIFT = 44


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as sorted 64-bit hashes, one text after the other, and their numbers.

    A text with fewer than ``size`` words has its whole word sequence as its only shingle.
    """
    words, counts = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    sequence = SequenceHashes(hash_words(words))
    ends = np.cumsum(counts)
    starts = ends - counts
    short = np.flatnonzero((counts > 0) & (counts < size))
    runs = np.maximum(counts - size + 1, 0)
    owner = np.repeat(np.arange(len(counts)), runs)
    first = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + starts[owner]
    hashes = np.concatenate([sequence.windows(size)[first], sequence.stretches(starts[short], ends[short])]).view(np.int64)
    owner = np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(counts))


def least_shared(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Tokens that a similar set has in common with one of this size, at least."""
    return -(-sizes * percent // 100)


def _set_batches(size: int, percent: int):
    """The name of each text's set, its number of shingles and its first tokens."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=_SLICE_BYTES):
            hashes, sizes = shingle_sets(part.column("text"), size)
            names = np.concatenate([[0], np.cumsum(mixed(hashes.view(np.uint64) + np.uint64(_ORDER_SEEDS[0])), dtype=np.uint64)])
            ends = np.cumsum(sizes)
            names = (names[ends] - names[ends - sizes]).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sizes), pa.array(names), _first_tokens(hashes, sizes, percent)],
                                             ["id", "n", "name", "tokens"])

    return run


def _first_tokens(tokens: np.ndarray, sizes: np.ndarray, percent: int) -> pa.ListArray:
    """The beginning of each set that shares tokens with that of every similar set."""
    taken = np.where(sizes > 0, sizes - least_shared(sizes, percent) + np.maximum(1, sizes // _SPARE), 0)
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return _lists(tokens[place < np.repeat(taken, sizes)], taken)


def _rare_first(percent: int, held: np.ndarray):
    """The first tokens of whole sets when rare tokens come first."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                tokens, sizes = part.column("tokens").flatten().to_numpy(), part.column("n").to_numpy()
                order = np.lexsort((tokens, held[tokens.view(np.uint64) >> np.uint64(_SLOT_SHIFT)], np.repeat(np.arange(len(sizes)), sizes)))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("n"), _first_tokens(tokens[order], sizes, percent)], ["id", "n", "tokens"])

    return run


def _slot_counts(sets: DataFrame) -> np.ndarray:
    """How many tokens of all sets fall into each of a fixed number of slots; it tells common tokens from rare ones."""
    counts = np.zeros(1 << 64 - _SLOT_SHIFT, np.uint32)
    slots = sets.select(F.explode("tokens").alias("token")).groupBy(F.shiftrightunsigned("token", _SLOT_SHIFT).alias("slot"))
    found = slots.count().toArrow()
    counts[found.column("slot").to_numpy()] = np.minimum(found.column("count").to_numpy(), 2**32 - 1)
    return counts


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def _marked_sets(size: int, marks: np.ndarray):
    """Whole sets of the texts whose spot is marked."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spots = batch.column("spot").to_numpy()
            batch = batch.filter(pa.array((marks[spots >> 3] >> (spots & 7) & 1).astype(bool)))
            for part in text_slices([batch], max_bytes=_SLICE_BYTES):
                hashes, sizes = shingle_sets(part.column("text"), size)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sizes), _lists(hashes, sizes)], ["id", "n", "tokens"])

    return run


def _spot(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(_SPOTS)).cast("int")


def _marks(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the spots of all ids; it spares texts that surely have no part from being hashed again."""
    marks = np.zeros(_SPOTS // 8, np.uint8)
    found = ids.select(_spot("id").alias("spot")).groupBy(F.expr("spot >> 3").alias("at")) \
        .agg(F.bit_or(F.expr("1 << (spot & 7)")).alias("bits")).toArrow()
    marks[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return marks


def _common(rows: np.ndarray, tokens: np.ndarray, n_rows: int) -> np.ndarray:
    """How many tokens each two rows have in common, from (row, token) pairs."""
    _, column, held = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = held[column] > 1
    rows, column = rows[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    total = np.zeros((n_rows, n_rows), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [low, low + _COLUMNS])
        held_by = np.zeros((n_rows, min(_COLUMNS, int(column[b - 1]) - low + 1)), np.float32)
        held_by[rows[a:b], column[a:b] - low] = 1
        total += held_by @ held_by.T
    return total.astype(np.int64)


def linked_sets(tokens: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which of the sets are similar enough, as a matrix of pairs."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = np.repeat(sizes - least_shared(sizes, percent) + 1, sizes)
    small, large = np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
    pairs = (100 * small >= percent * large) & ~np.eye(len(sizes), dtype=bool)
    for seed in _ORDER_SEEDS[1:]:
        if not pairs.any():
            return pairs
        order = np.lexsort((mixed(tokens.view(np.uint64) ^ np.uint64(seed)), rows))
        chosen = order[place < first]
        pairs &= _common(rows[chosen], tokens[chosen], len(sizes)) > 0
    left = pairs.any(axis=1)
    chosen = left[rows]
    common = _common(rows[chosen], tokens[chosen], len(sizes))
    return pairs & (100 * common >= percent * (np.add.outer(sizes, sizes) - common))


def _block_links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes = table.column("id").to_numpy()
        links = np.zeros((0, 0), bool)
        if len(nodes) > 1:
            lists = table.column("tokens").chunk(0)
            links = linked_sets(lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy().astype(np.int64), percent)
        least = np.arange(len(links))
        while len(least):  # each set takes the smallest place among its own and its neighbours'
            now = np.minimum(least, np.where(links, least, len(least)).min(axis=1))
            if (now == least).all():
                break
            least = now
        moved = np.flatnonzero(least != np.arange(len(least)))
        return pa.table({"a": nodes[moved], "b": nodes[least[moved]]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return run


def _sharing(firsts: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``n`` of the sets that share enough of their first ``tokens`` with other rows to be similar to one."""
    dealt = firsts.select("id", "n", F.explode("tokens").alias("token"))
    tokens = stored(dealt.groupBy("token").count().where("count > 1").select("token"), "shared-tokens")
    # The smallest set that can be similar to one of n tokens holds percent * n / 100.
    needed = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * percent / 100) / _SPARE))
    return dealt.join(tokens, "token").groupBy("id", "n").count().where(F.col("count") >= needed).select("id", "n")


def _blocks(firsts: DataFrame, percent: int) -> DataFrame:
    """Where sets meet: ``hub``, ``low``, ``high``, ``id``; any two with a common first token meet at least once."""
    enough = F.expr(f"n - ceil(n * {percent} / 100) + 1").cast("int")
    lists = stored(firsts.select("id", "n", F.explode(F.slice("tokens", F.lit(1), enough)).alias("token")), "token-lists")
    hubs = stored(lists.groupBy("token").agg(F.min("id").alias("hub"), F.count("*").alias("held")).where("held > 1").drop("held"), "hubs")
    members = stored(lists.join(hubs, "token").select("hub", "id", "n").distinct(), "groups")
    sizes = stored(members.groupBy("hub").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_TOKENS)).cast("int").alias("blocks")), "group-sizes")
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    others = F.when(F.col("blocks") == 1, F.array("own")).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own")))
    return members.join(sizes, "hub").withColumn("own", own).select("hub", "id", "own", F.explode(others).alias("other")) \
        .select("hub", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id")


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Groups of documents linked by shingle sets of at least ``min_percent`` Jaccard similarity.

    Returns one row per document: its id, ``n_shingles`` (A-Z in lower case) and ``component_id``,
    the smallest id that can be reached over links, its own included. Texts without words (NULL,
    empty, white space) are linked with nothing; texts of fewer words than a shingle are linked
    when equal. Rows without an id are left out; repeated rows get the same result each. An empty
    table gives no rows; other columns are not looked at. Shingles are told apart by 64-bit hashes.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    heads = stored(texts.mapInArrow(_set_batches(shingle_words, min_percent), "id long, n long, name long, tokens array<long>"), "first-tokens")
    nodes = stored(heads.where("n > 0").groupBy("n", "name").agg(F.min("id").alias("id")), "distinct-sets")
    candidates = stored(_sharing(heads, min_percent).join(nodes.select("id"), "id", "left_semi"), "candidates")

    sets = stored(texts.withColumn("spot", _spot("id")).mapInArrow(
        _marked_sets(shingle_words, _marks(candidates)), "id long, n long, tokens array<long>"), "sets")
    firsts = sets.mapInArrow(_rare_first(min_percent, _slot_counts(sets)), "id long, n long, tokens array<long>") \
        .join(candidates.select("id"), "id", "left_semi")
    firsts = stored(firsts, "first-tokens")
    # Without the copies of equal sets, and with rare tokens first, fewer have enough in common with others.
    firsts = firsts.join(stored(_sharing(firsts, min_percent), "candidates").select("id"), "id", "left_semi")

    links = _blocks(firsts, min_percent).join(sets, "id").groupBy("hub", "low", "high").applyInArrow(_block_links(min_percent), "a long, b long")
    components = connected_components(links).withColumnRenamed("node", "id")
    groups = stored(nodes.join(components, "id", "left").select("n", "name", F.coalesce("component", "id").alias("component_id")), "components")
    return heads.select("id", "n", "name").join(groups, ["n", "name"], "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar documents of the whole ``documents`` table."""
    return similar_documents(read_columns(spark, data_dir, "documents", "doc_id", "text"))
