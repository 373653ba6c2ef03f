"""From raw documents to packed training sequences.

Every stage is a function of the session, the documents its predecessor kept, and the folder that
holds the other tables. All stages but the last return documents with the columns they came with.
Documents are told apart by ``doc_id``: a stage refuses documents with missing or repeated ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.exact_dedup import exact_duplicates
from tallyhouse.llm.packing import packed_sequences
from tallyhouse.llm.quality import select_quality
from tallyhouse.llm.simhash import near_duplicates
from tallyhouse.llm.store import read_columns, stored
from tallyhouse.llm.substring_dedup import without_repeats
from tallyhouse.llm.vocabulary import default_path


def _require_ids(docs: DataFrame) -> None:
    """Joins on the id would lose documents without one, and mix up or multiply those that share one."""
    odd = docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").first()
    if odd:
        raise ValueError(f"doc_id must be filled and unique, but {odd['count']} documents have {odd['doc_id']}")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that quality selection, learnt from the ``labels`` table, rejects."""
    _require_ids(docs)
    return _without(docs, select_quality(docs, read_columns(spark, data_dir, "labels", "doc_id", "quality")).where("NOT kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal text keep the one with the smallest id."""
    _require_ids(docs)
    return _without(docs, exact_duplicates(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id."""
    _require_ids(docs)
    return _without(docs, near_duplicates(docs).where("doc_id != component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too; a text that loses nothing stays as it is."""
    _require_ids(docs)
    kept = without_repeats(docs).select("doc_id", "kept").alias("cut")
    new = {"text": F.col("cut.kept"), "n_chars": F.coalesce(F.length("cut.kept"), F.lit(0)).cast("long")}
    return docs.alias("doc").drop("text").join(kept, "doc_id").select(
        *(new.get(c, F.col(f"doc.{c}")).alias(c) for c in docs.columns))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens."""
    _require_ids(docs)
    return packed_sequences(docs, default_path("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored before the next stage."""
    docs = read_columns(spark, data_dir, "documents", "*")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
