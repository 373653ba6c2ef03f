"""Document fingerprints from randomised subsets of a lexicon (I-Match).

The lexicon holds the terms whose inverse document frequency lies in a chosen band: neither words
that are everywhere nor words that hardly occur. From it, random subsets of several densities are
drawn. A document has one hash per subset: that of its distinct terms in the subset, in order. An
edit changes only the hashes of subsets that hold a changed term, so the share of equal hashes
says how alike two documents are.

Some texts have hardly any usable subset of the lexicon: short ones, very long ones, and those
whose terms a large group of near copies has made common. So every document also has hashes of
subsets of all its terms, each made sparser until it holds a single term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.store import read_columns, stored

#: Document frequency of lexicon terms as shares of all documents. The lexicon can't hold more than
#: (distinct terms of an average document) / MIN_SHARE terms, whatever the size of the corpus.
MIN_SHARE, MAX_SHARE = 0.0005, 0.05
#: One subset in four terms, in sixteen, ...: six of each density, so that some suit any length.
DENSITIES, SUBSETS_EACH = (4, 16, 64, 256, 1024), 6
#: A subset with more of a document's terms than this changes with any edit and is left out.
MAX_SUBSET_TERMS = 4
#: With fewer lexicon terms or fewer hashes from them, only the subsets of all terms count.
MIN_TERMS, MIN_HASHES = 8, 4
#: Subsets of all terms, each with one of a document's terms: the first in a random order.
SINGLE_TERMS = 12


def _terms(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(text), r"[\x20\x09-\x0D]+"))


def _first_term(terms: Column, order: int) -> Column:
    return F.array_min(F.transform(terms, lambda term: F.hash(term, F.lit(order))))


def _distinct_texts(texts: DataFrame) -> DataFrame:
    """``texts`` without later copies. Only hashes and ids are compared; the texts stay where they are."""
    hashes = texts.select("id", F.xxhash64("text").alias("hash"))
    copies = stored(hashes.join(hashes.groupBy("hash").agg(F.min("id").alias("id")), "id", "left_anti").select("id"), "copies")
    return texts.join(copies, "id", "left_anti")


def lexicon(texts: DataFrame, min_share: float = MIN_SHARE, max_share: float = MAX_SHARE) -> DataFrame:
    """Terms in the frequency band: ``term``, ``number`` (a hash) and ``subsets`` (a bit for each).

    Equal texts count once, so a text that is copied often keeps its terms.
    """
    texts = _distinct_texts(texts)
    total = texts.count()
    subsets = F.lit(0)
    for i in range(len(DENSITIES) * SUBSETS_EACH):
        chosen = F.pmod(F.xxhash64("term", F.lit(i)), F.lit(DENSITIES[i // SUBSETS_EACH])) == 0
        subsets = subsets + F.when(chosen, F.lit(1 << i)).otherwise(F.lit(0))
    return texts.select(F.explode(_terms(F.col("text"))).alias("term")).where("term != ''").groupBy("term").count() \
        .where(F.col("count").between(min_share * total, max(1, max_share * total))) \
        .select("term", F.xxhash64("term").alias("number"), subsets.cast("long").alias("subsets")).where("subsets != 0")


def fingerprints(texts: DataFrame, terms: DataFrame, *keys: str) -> DataFrame:
    """``prints``, the subset hashes of each text, by the key columns; NULL for a subset left out.

    Hashes of lexicon subsets come first, those of ``SINGLE_TERMS`` subsets of all terms last.
    """
    # The outer one-element array makes Spark split a text once, not once per hash.
    split = F.transform(F.array(_terms(F.col("text"))), lambda words: F.struct(
        words.alias("words"), F.array(*(_first_term(words, order) for order in range(SINGLE_TERMS))).alias("singles")))[0]
    words = texts.select(*keys, split.alias("of")).select(*keys, "of.words", "of.singles")
    # The NULL at the end keeps a row of texts without lexicon terms; other terms go before the sum.
    rows = words.select(*keys, "singles", F.explode(F.array_append("words", F.lit(None))).alias("term"))
    found = rows.join(F.broadcast(terms), "term", "left").where("number IS NOT NULL OR term IS NULL").groupBy(*keys).agg(
        F.first(F.when(F.col("term").isNull(), F.col("singles")), ignorenulls=True).alias("singles"),
        F.sort_array(F.collect_set(F.when(F.col("number").isNotNull(), F.struct("number", "subsets")))).alias("terms"))

    def hashes(terms: Column) -> Column:
        chosen = F.transform(F.sequence(F.lit(0), F.lit(len(DENSITIES) * SUBSETS_EACH - 1)),
                             lambda i: F.filter(terms, lambda t: F.getbit(t.subsets, i) == 1))
        return F.transform(chosen, lambda ts: F.when(F.size(ts).between(1, MAX_SUBSET_TERMS), F.hash(ts.number)))

    def enough(terms: Column, each: Column) -> Column:
        known = (F.size(terms) >= MIN_TERMS) & (F.size(F.array_compact(each)) >= MIN_HASHES)
        return F.when(known, each).otherwise(F.array_repeat(F.lit(None).cast("int"), len(DENSITIES) * SUBSETS_EACH))

    # As above: the terms are sorted once, not once per subset.
    each = found.select(*keys, "singles", F.transform(F.array("terms"), lambda ts: F.struct(ts.alias("terms"), hashes(ts).alias("each")))[0].alias("of"))
    return each.select(*keys, F.concat(enough(F.col("of.terms"), F.col("of.each")), "singles").alias("prints"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal hashes among the subsets that either fingerprint has; equal ones: 1.

    Lexicon subsets are compared if both texts have them, subsets of all terms otherwise.
    """
    of_lexicon = len(DENSITIES) * SUBSETS_EACH

    def share(start: int, length: int) -> Column:
        pairs = F.arrays_zip(F.slice(a, start, length).alias("a"), F.slice(b, start, length).alias("b"))
        either = F.size(F.filter(pairs, lambda p: p.a.isNotNull() | p.b.isNotNull()))
        return F.size(F.filter(pairs, lambda p: p.a == p.b)) / either

    known = [F.size(F.array_compact(F.slice(x, 1, of_lexicon))) > 0 for x in (a, b)]
    return F.when(known[0] & known[1], share(1, of_lexicon)).otherwise(share(of_lexicon + 1, SINGLE_TERMS))


def _text(prints: Column) -> Column:
    return F.array_join(F.transform(prints, lambda x: F.lower(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))))), "-", "")


def next_below(ids: DataFrame) -> DataFrame:
    """Each row's ``next_id``, the largest smaller ``id``; the smallest row's is the largest id."""
    placed = stored(ids.repartitionByRange("id").withColumn("part", F.spark_partition_id()), "ordered")
    # One row for each partition.
    ends = placed.groupBy("part").agg(F.max("id").alias("top")) \
        .select("part", F.coalesce(F.lag("top").over(Window.orderBy("part")), F.max("top").over(Window.partitionBy())).alias("below"))
    own = F.lag("id").over(Window.partitionBy("part").orderBy("id"))
    return placed.withColumn("next_id", own).join(F.broadcast(ends), "part") \
        .withColumn("next_id", F.coalesce("next_id", "below")).drop("part", "below")


def fingerprint_stability(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of all texts and of edited copies, and how alike they are.

    In the edited copy, the last third of a text gives way to the beginning of the next document
    in descending order of ids (after the last: the first). Returns one row per document: its id,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``. Equal texts have equal fingerprints. NULL counts as empty; an empty table
    gives no rows. Ids must be unique and not NULL.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    terms = stored(lexicon(texts), "lexicon")
    order = stored(next_below(texts.select("id", F.length("text").cast("long").alias("n_chars"))), "next")
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    heads = order.withColumnRenamed("id", "user").join(texts, F.col("next_id") == F.col("id")) \
        .select(F.col("user").alias("id"), "n_chars", F.substring("text", F.lit(1), cut).alias("head"))
    edited = texts.join(heads, "id").select(
        "id", "text", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut), "head").alias("edited"))
    both = edited.select("id", F.explode(F.array(
        F.struct(F.lit(False).alias("changed"), "text"), F.struct(F.lit(True).alias("changed"), F.col("edited").alias("text")))).alias("t")) \
        .select("id", "t.changed", "t.text")
    prints = fingerprints(both, terms, "id", "changed").groupBy("id").agg(
        F.max(F.when(~F.col("changed"), F.col("prints"))).alias("prints"),
        F.max(F.when(F.col("changed"), F.col("prints"))).alias("edited_prints"))
    known = stored(prints.join(edited.select("id", F.sha2("edited", 256).alias("edited_sha256")), "id"), "fingerprints")
    return known.join(order, "id").join(known.select(F.col("id").alias("next_id"), F.col("prints").alias("next_prints")), "next_id").select(
        F.col("id").alias(id_column), "n_chars", "edited_sha256", _text(F.col("prints")).alias("fingerprint"),
        _text(F.col("edited_prints")).alias("edited_fingerprint"),
        likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
        likeness(F.col("prints"), F.col("next_prints")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table and their stability under edits."""
    return fingerprint_stability(read_columns(spark, data_dir, "documents", "doc_id", "text"))
