from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from statline.llm import packing


def test_bounds_against_all_choices():
    rng = np.random.default_rng(2)
    for _ in range(20):
        longest = np.unique(rng.integers(1, 60, 9))
        counts = rng.integers(1, 20, len(longest))
        cost = lambda bounds: sum(c * min(b for b in bounds if b >= x) for x, c in zip(longest, counts))
        best = min(cost([*inner, longest[-1]]) for inner in combinations(longest[:-1], 2))
        assert cost(packing.best_bounds(longest, counts, 3)) == best


def test_length_classes_hold_their_lengths(spark):
    lengths = [0, 1, 2, 127, 128, 255, 256, 257, 511, 512, 1023, 1024, 65_535, 65_536, 10**9]
    df = spark.createDataFrame([(n,) for n in lengths], "n long").select("n", packing.length_class(F.col("n")).alias("c"))
    for r in df.collect():
        assert r["n"] <= r["c"] <= max(r["n"] * 1.008, r["n"])


@pytest.mark.parametrize("slice_rows", [100_000, 50])
def test_batches_are_full_and_within_budget(table, monkeypatch, slice_rows):
    monkeypatch.setattr(packing, "SLICE_ROWS", slice_rows)
    docs = [(i, "w " * (i * i % 97)) for i in range(1000)] + [(2000, "w " * 500), (2001, None), (2002, ""), (None, "a"), (7, "b")]
    rows = packing.pack_documents(table(docs), budget=300, buckets=4).collect()
    assert sorted(r["n_tokens"] for r in rows) == sorted(len((t or "").split()) for _, t in docs)
    batches = defaultdict(list)
    for r in rows:
        assert r["n_tokens"] <= r["padded_tokens"]
        batches[r["padded_tokens"], r["batch"]].append(r["place"])
    assert len({p for p, _ in batches}) == 4
    for (padded, _), places in batches.items():
        assert sorted(places) == list(range(len(places))) and (len(places) == 1 or len(places) * padded <= 300)
    for bucket in {p for p, _ in batches}:
        short = [b for (p, b), places in batches.items() if p == bucket and len(places) < max(1, 300 // bucket)]
        assert len(short) <= 1


def test_empty_table(table):
    assert packing.pack_documents(table([])).count() == 0
