from __future__ import annotations

import re
from collections import defaultdict

import pytest

from statline.llm import mixing, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def water_level(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    """Targets by repeated resharing: cap what is over its limit, share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped: set = set()
    total = sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in capped)
        free = [s for s in names if s not in capped]
        level = rest / sum(weight[s] for s in free) if free else 0
        over = {s for s in free if level * weight[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in capped else level * weight[s] for s in names}
        capped |= over


def check_mix(rows, docs) -> None:
    size = {d[0]: len(WORD.findall(d[1] or "")) for d in docs}
    by_source = defaultdict(int)
    for d in docs:
        by_source[d[2]] += size[d[0]]
    targets, taken, largest = water_level(by_source), defaultdict(int), defaultdict(int)
    assert len(rows) == len(docs)
    for r in rows:
        assert r["size"] == size[r["doc_id"]]
        assert r["source_size"] == by_source[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]])
        assert r["taken"] <= 3 * r["size"] and (r["size"] == 0 or r["taken"] % r["size"] == 0)
        taken[r["source"]] += r["taken"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    for s in by_source:
        assert abs(taken[s] - targets[s]) <= largest[s] / 2 + 1e-6


def test_sample_meets_targets_and_reruns_agree(spark, data_root, sample):
    rows = queries.source_mix(spark, f"{data_root}/sf0.01").collect()
    check_mix(rows, sample)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, queries.source_mix(spark, f"{data_root}/sf0.01").collect()))


def test_odd_sources(table):
    docs = [(i, "word " * (i % 7), "big") for i in range(90)]
    docs += [(100, None, "empty"), (101, "", "empty"), (102, "one two", None), (103, "a b c", "é"), (104, "x", "Z")]
    mix = mixing.mix_sources(table(docs))
    rows = [{**r.asDict(), "taken": r["size"] * r["times"]} for r in mix.collect()]
    check_mix(rows, docs)


def test_mixed_documents_repeat_whole_rows(table):
    docs = table([(i, "a b c", "small" if i == 0 else "large") for i in range(60)])
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts[0] == 3 and all(1 <= n <= 3 for n in counts.values())


def test_empty_table(table):
    assert mixing.mix_sources(table([])).collect() == []
    assert mixing.mixed_documents(table([])).collect() == []
