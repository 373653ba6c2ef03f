"""Hard negatives and their matrix product against brute force, on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 65, 130), (129, 64, 33), (200, 100, 300)])
@pytest.mark.parametrize("size", [300, 1 << 28])
def test_strassen_is_exact(shape, size):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-size, size, shape[:2]), rng.integers(-size, size, shape[1:])
    assert (hard_negatives.strassen(a, b) == a @ b).all()


def brute_force(rows, step):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor in (i for i in rows if i % step == 0):
        label, own = rows[anchor]
        score = {i: sum(x * y for x, y in zip(own, v)) for i, (_, v) in rows.items()}
        ranked = sorted(rows, key=lambda i: (-score[i], i))
        for positive in [i for i in ranked if i != anchor and rows[i][0] == label][:5]:
            p = score[positive]
            far = [i for i in ranked if rows[i][0] != label and 30 * p <= 100 * score[i] <= 90 * p][:10]
            out |= {(anchor, positive, rank, i, p, score[i]) for rank, i in enumerate(far, 1)}
    return out


def test_mined_rows_equal_brute_force(spark, monkeypatch):
    rng = random.Random(7)
    centres = [[rng.gauss(0, 1) for _ in range(20)] for _ in range(3)]
    vector = lambda label: [float(np.float32(x + rng.gauss(0, 0.8))) for x in centres[label]]
    rows = [(i, vector(i % 3), i % 3) for i in range(400)]
    same = rows[5][1]
    rows += [(i, same, i % 2) for i in range(400, 520)]  # one very common vector
    rows += [(600, None, 1), (610, vector(1), None), (620, [float("nan")] * 20, 1), (630, [None] * 20, 2), (640, [float("inf")] * 20, 0),
             (650, [0.0] * 20, 0), (660, vector(0)[:7], 0)]
    table = spark.createDataFrame([(*r, "other", "columns") for r in rows], SCHEMA).repartition(4)
    want = brute_force(rows, 10)
    for sizes in ((512, 8192), (9, 50)):
        monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", sizes[0])
        monkeypatch.setattr(hard_negatives, "BLOCK_CANDIDATES", sizes[1])
        got = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("id") % 10 == 0).collect()]
        assert len(got) == len(set(got)) and set(got) == want
    assert len(want) > 500
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("id") % 10 == 0).isEmpty()
    repeated = table.unionByName(table)
    assert {tuple(r) for r in hard_negatives.mine_hard_negatives(repeated, F.col("id") % 10 == 0).collect()} == want
