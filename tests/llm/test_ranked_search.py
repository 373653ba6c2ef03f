"""Ranked search against scoring every pair. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tallyhouse.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(texts, items, top=10):
    terms = lambda t: TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs = {i: terms(t) for i, t in texts.items()}
    n_docs, total = sum(bool(ts) for ts in docs.values()), sum(map(len, docs.values()))
    held, counts = Counter(t for ts in docs.values() for t in set(ts)), {i: Counter(ts) for i, ts in docs.items()}
    out = set()
    for item, text in items.items():
        scores = {}
        for i, ts in docs.items():
            m = 25 + 75 * len(ts) * n_docs // total if total else 0
            scores[i] = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * counts[i][t] // (1000 * counts[i][t] + 8 * m))
                            for t in terms(text) if counts[i][t])
        best = sorted((i for i in scores if scores[i] > 0), key=lambda i: (-scores[i], i))[:top]
        out |= {(item, rank, i, scores[i]) for rank, i in enumerate(best, 1)}
    return out


def test_ranking_equals_scoring_every_pair(spark, monkeypatch):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh0ÄéЖ", k=rng.randint(1, 4))) for _ in range(500)]
    draw = lambda n: rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=n)
    texts = {i: rng.choice([" ", ", ", "_", "\n"]).join(draw(rng.randint(1, 120))) for i in range(700)}
    items = {i: " ".join(draw(rng.randint(1, 15))) for i in range(60)}
    texts |= {1000 + i: items[i % 3] for i in range(40)}  # ties
    texts |= {2000: None, 2001: "", 2002: "... !", 2003: " ".join(draw(30_000)), 2004: "ONE-one\x7fone\x00ONE"}
    items |= {100: None, 101: "", 102: "?!", 103: "one", 104: "nowhere", 105: "one one One " + items[0]}
    docs = spark.createDataFrame([(i, t, "other") for i, t in texts.items()], "doc_id long, text string, n string").repartition(3)
    asked = spark.createDataFrame([(i, t, 0) for i, t in items.items()], "item_id long, text string, score int")
    want = brute_force(texts, items)
    for leaf, block in ((ranked_search.DOCUMENT_LEAF, ranked_search.BLOCK_ITEMS), (4, 30)):
        monkeypatch.setattr(ranked_search, "DOCUMENT_LEAF", leaf)
        monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", block)
        rows = [tuple(r) for r in ranked_search.search(docs, asked).collect()]
        assert len(rows) == len(set(rows)) and set(rows) == want
    assert ranked_search.search(docs.limit(0), asked).isEmpty() and ranked_search.search(docs, asked.limit(0)).isEmpty()


def test_bounds_prune_documents(monkeypatch):
    scored = []
    score = ranked_search.ItemTree._score
    monkeypatch.setattr(ranked_search.ItemTree, "_score", lambda self, *a: scored.append(a[0]) or score(self, *a))
    import numpy as np

    tree = ranked_search.ItemTree(np.array([0, 1]), np.array([0, 1]), np.array([5, 7]), 2, 2, 3)
    batch = lambda value, n=300: (np.arange(n), np.arange(n), np.arange(n) % 2, np.full(n, value))
    tree.search(*batch(100))
    before = len(scored)
    tree.search(*batch(10))
    assert before and len(scored) == before
    assert tree.scores[:, -1].min() == 500
