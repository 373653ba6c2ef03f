"""Exact duplicate documents by deterministic block naming.

A text is cut into blocks of a fixed size. Equal blocks get one integer name, and the names of
adjacent blocks are named in pairs, level by level, until one name is left per text. Names are
given to distinct contents, never to hashes of them, so two texts share a name only when they
are equal. Only distinct blocks travel with their bytes, each combined before the shuffle;
everything after that moves integers.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.store import read_columns, stored

BLOCK_BYTES = 4096
_NO_BLOCK = -1


def normalised(text: Column) -> Column:
    """The text with every run of white space replaced by one space; NULL counts as empty."""
    # A single space is left as it is, so the pattern only matches where something changes.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x09-\x0D\x20]*|\x20[\x09-\x0D\x20]+", " ")


def _blocks(text: Column, block_bytes: int) -> Column:
    """The UTF-8 bytes of a text in blocks; an empty text is one empty block."""
    # The outer one-element array makes Spark compute the bytes once, not once per block.
    def cut(data: Column) -> Column:
        last = F.greatest(F.lit(0), F.ceil(F.octet_length(data) / block_bytes).cast("int") - 1)
        return F.transform(F.sequence(F.lit(0), last),
                           lambda i: F.substring(data, i * block_bytes + 1, F.lit(block_bytes)))

    return F.transform(F.array(F.encode(text, "UTF-8")), cut)[0]


def _key(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(block, F.lit(seed)).alias("a"), F.xxhash64(F.lit(seed), block).alias("b"))


def _named_blocks(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Names of all distinct blocks by a 128-bit key, and the seed of a key that tells all of them apart."""
    for seed in count():
        names = stored(
            blocks.select(_key(F.col("block"), seed).alias("key"), "block").distinct()
            .sortWithinPartitions("block")
            .select("key", F.monotonically_increasing_id().alias("name")), "block-names")
        if names.groupBy("key").count().where("count > 1").isEmpty():
            return names, seed


def text_identities(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``id``, ``blocks``, ``name``, ``text_sha256``.

    Two documents have the same (``blocks``, ``name``) exactly when their normalised texts are
    equal. NULL and empty texts are equal. Ids must be unique and not NULL.
    """
    texts = docs.select(F.col(id_column).alias("id"), normalised(F.col(text_column)).alias("text"))
    names, seed = _named_blocks(texts.select(F.explode(_blocks(F.col("text"), block_bytes)).alias("block")))
    placed = texts.select(
        "id", F.sha2(F.col("text"), 256).alias("text_sha256"),
        F.transform(_blocks(F.col("text"), block_bytes), lambda b: _key(b, seed)).alias("keys"),
    ).withColumn("blocks", F.size("keys")).select("id", "blocks", "text_sha256", F.posexplode("keys").alias("place", "key"))
    level = stored(placed.join(names, "key").select(
        "id", "blocks", "place", "name", F.when(F.col("place") == 0, F.col("text_sha256")).alias("text_sha256")), "blocks")

    finished = level.where("blocks = 1")
    width = 1
    level = level.where("blocks > 1")
    while not level.isEmpty():
        left = F.col("place") % 2 == 0
        pairs = stored(level.groupBy("id", "blocks", F.floor(F.col("place") / 2).alias("place")).agg(
            F.max(F.when(left, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(~left, F.col("name"))), F.lit(_NO_BLOCK)).alias("right"),
            F.max("text_sha256").alias("text_sha256")), "pairs")
        pair_names = stored(pairs.select("left", "right").distinct().sortWithinPartitions("left", "right")
                            .select("left", "right", F.monotonically_increasing_id().alias("name")), "pair-names")
        level = pairs.join(pair_names, ["left", "right"]).select("id", "blocks", "place", "name", "text_sha256")
        width *= 2
        finished = finished.unionByName(level.where(F.col("blocks") <= width))
        level = level.where(F.col("blocks") > width)
    return finished.select("id", "blocks", "name", "text_sha256")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Groups of documents whose texts are equal up to the amount and kind of white space.

    Returns one row per document: its id, ``keep_id`` (the smallest id of its group, whose row
    stays), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. NULL and empty
    texts form one group; an empty table gives no rows; other columns are not looked at.
    """
    named = stored(text_identities(docs, id_column, text_column, block_bytes), "identities")
    # Stored, so that both sides of the join are dealt out anew and Spark can split a large group.
    groups = stored(named.groupBy("blocks", "name").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")), "groups")
    return named.join(groups, ["blocks", "name"]).select(
        F.col("id").alias(id_column), "keep_id", "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"), "text_sha256")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate groups of the whole ``documents`` table."""
    return exact_duplicates(read_columns(spark, data_dir, "documents", "doc_id", "text"))
