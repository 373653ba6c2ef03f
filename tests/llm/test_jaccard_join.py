"""Documents linked by shared shingles, against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np

from tallyhouse.llm import jaccard_join

SCHEMA = "doc_id long, text string, tokens string, node string"


def made_up_texts() -> dict[int, str | None]:
    """Families of edited copies around the threshold, exact copies, a shared passage, odd rows."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    passage = [word() for _ in range(60)]
    texts: dict[int, str | None] = {}
    for family in range(12):
        base = [word() for _ in range(rng.choice([4, 6, 30, 120, 400]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = word()
            texts[len(texts)] = " ".join(copy if rng.random() < 0.7 else [*copy, word()])
    for _ in range(30):
        texts[len(texts)] = " ".join([*passage, *(word() for _ in range(rng.randint(5, 60)))])
    odd = [None, "", " \n", "one", "ONE", "one two", "ΣΑΣ ß a b c", "σας ß a b c", "same " * 300, "same " * 7, texts[3].upper(), texts[3].replace(" ", "\t\n")]
    return texts | {len(texts) + i: t for i, t in enumerate(odd)}


def brute_force(texts, size=5, percent=80):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    near = {i: [j for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])] for i in sets}
    group = {i: i for i in sets}
    while True:
        now = {i: min([group[i], *(group[j] for j in near[i])]) for i in sets}
        if now == group:
            return {i: (len(sets[i]), group[i]) for i in sets}
        group = now


def test_links_equal_those_of_all_pairs(spark, monkeypatch):
    texts = made_up_texts()
    want = brute_force(texts)
    docs = spark.createDataFrame([(i, t, "other", "columns") for i, t in texts.items()], SCHEMA).repartition(5)
    for blocks in (jaccard_join.BLOCK_SETS, 5):
        monkeypatch.setattr(jaccard_join, "BLOCK_SETS", blocks)
        rows = jaccard_join.similar_documents(docs).collect()
        assert len(rows) == len(texts) and {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert len({g for _, g in want.values()}) < len(texts) - 30
    assert jaccard_join.similar_documents(docs.limit(0)).isEmpty()


def test_repeated_and_unnamed_rows(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (1, text + " i")], "doc_id long, text string")
    assert sorted(map(tuple, jaccard_join.similar_documents(docs).collect())) == [(1, 5, 1), (3, 4, 1), (3, 4, 1)]


def test_orders_lose_no_pair():
    rng = np.random.default_rng(2)
    base = rng.integers(-2**62, 2**62, 200)
    sets = [np.unique(np.concatenate([rng.choice(base, rng.integers(150, 200), replace=False), rng.integers(0, 2**62, rng.integers(0, 12))])) for _ in range(80)]
    got = jaccard_join.linked_sets(np.concatenate(sets), np.array([len(s) for s in sets]), 80)
    want = [[i != j and 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    assert (got == np.array(want)).all() and got.any() and not got.all()
