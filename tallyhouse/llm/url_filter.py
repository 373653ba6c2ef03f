"""URL filtering: explicit rules, and gradient-boosted trees for the URLs that no rule names.

The trees see lexical features only: length, depth, digit ratio, entropy, number of parameters and
how URLs with the same host ending were judged. They learn from URLs that the rules decide.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.store import read_columns, stored

#: (verdict, host, start of the path)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Labelled URLs that the trees are fitted on, at most. Host endings are counted over all labelled URLs.
MAX_LABELS = 20_000
_FEATURES = ["length", "depth", "digits", "entropy", "parameters", "ending_rate", "ending_count"]
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPLIT = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _SPLIT, 1), F.lit("")), _UPPER, _UPPER.lower())


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _SPLIT, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none does."""
    def chain(found: Column | None, rule: tuple[str, str, str]) -> Column:
        verdict, domain, start = rule
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        value = F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))
        return F.when(fits, value) if found is None else found.when(fits, value)

    return reduce(chain, sorted(rules, key=lambda r: -len(r[1] + r[2])), None)


def _ending() -> Column:
    return F.substring_index("host", ".", -1)


def _lexical(urls: DataFrame) -> DataFrame:
    text = F.coalesce("url", F.lit(""))
    length = F.length(text)
    counts = F.transform(F.array_distinct(F.split(text, "")), lambda c: length - F.length(F.replace(text, c, F.lit(""))))
    shares = F.transform(F.filter(counts, lambda n: n > 0), lambda n: n / length)
    return urls.select(
        "*", length.alias("length"), (F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit("")))).alias("depth"),
        (F.length(F.regexp_replace(text, r"[^0-9]+", "")) / F.greatest(length, F.lit(1))).alias("digits"),
        F.coalesce(F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p)), F.lit(0.0)).alias("entropy"),
        F.when(text.contains("?"), F.size(F.split(F.regexp_extract(text, r"\?([^#]*)", 1), "&"))).otherwise(0).alias("parameters"),
        _ending().alias("ending"))


def judge_urls(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
               rules: Sequence[tuple[str, str, str]] = RULES, max_labels: int = MAX_LABELS, seed: int = 7) -> DataFrame:
    """Allow or block every URL.

    A rule holds for its host and all hosts below it, for paths that start as the rule's does; the
    longest fitting rule decides. Returns one row per page: its id, ``host``, ``path``, ``rule``
    (NULL if none fits), ``verdict`` and ``block_probability`` (NULL where a rule decides). NULL
    and text without ``://`` have an empty host and path. If the rules decide no URL, or all
    alike, there is nothing to learn: the others are allowed, or judged as those were.
    """
    parts = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                         host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path"))
    ruled = parts.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = ruled.where("match IS NOT NULL").withColumn("label", (F.col("match.verdict") == "block").cast("double"))
    by_ending = stored(labelled.groupBy(_ending().alias("ending")).agg(F.sum("label").alias("blocked"), F.count("*").alias("urls")), "host-endings")
    rate = by_ending.agg(F.sum("blocked") / F.sum("urls")).first()[0]
    decided = ruled.where("match IS NOT NULL").select(
        "id", "host", "path", "match.rule", "match.verdict", F.lit(None).cast("double").alias("block_probability"))
    rest = ruled.where("match IS NULL").drop("match")
    if rate is None or rate in (0.0, 1.0):
        judged = rest.withColumn("block_probability", F.lit(rate or 0.0))
    else:
        sample = stored(_lexical(labelled.orderBy(F.xxhash64("url"), "id").limit(max_labels)), "labelled-urls")
        endings = by_ending.select("ending", ((F.col("blocked") + rate) / (F.col("urls") + 1)).alias("ending_rate"),
                                   F.col("urls").cast("double").alias("ending_count"))
        vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features")

        def featured(urls: DataFrame) -> DataFrame:
            known = urls.join(endings, "ending", "left").fillna({"ending_rate": rate, "ending_count": 0.0})
            return vectors.transform(known)

        trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=seed).fit(featured(sample).select("features", "label"))
        judged = trees.transform(featured(_lexical(rest))).withColumn("block_probability", vector_to_array("probability")[1])
    judged = judged.select("id", "host", "path", F.lit(None).cast("string").alias("rule"),
                           F.when(F.col("block_probability") > 0.5, "block").otherwise("allow").alias("verdict"), "block_probability")
    return decided.unionByName(judged).withColumnRenamed("id", id_column)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every URL of the ``pages`` table."""
    return judge_urls(read_columns(spark, data_dir, "pages", "page_id", "url"))
