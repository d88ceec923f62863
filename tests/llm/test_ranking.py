from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from statline.llm import queries, ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_ranks(docs: list, items: list, most: int = 10) -> dict:
    """Every document scored for every item."""
    terms = lambda text: Counter(TERM.findall((text or "").translate(LOWER)))
    held = {i: terms(text) for i, text in docs}
    sizes = {i: sum(t.values()) for i, t in held.items()}
    n, total = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    df = Counter(t for own in held.values() for t in own)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for t, d in df.items()}
    out = {}
    for item, text in items:
        scores = []
        for i, own in held.items():
            level = 25 + 75 * sizes[i] * n // total if total else 0
            score = sum(weight[t] * c * (10**9 * own[t] // (1000 * own[t] + 8 * level)) for t, c in terms(text).items() if t in own)
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:most], 1)}
    return out


def found(df) -> dict:
    return {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in df.collect()}


def test_sample_against_scores_of_all_pairs(spark, data_root, sample):
    folder = f"{data_root}/sf0.01"
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    df = queries.documents_for_benchmark_items(spark, folder)
    assert df.count() == len(items) * 10 and found(df) == plain_ranks([d[:2] for d in sample], items)


@pytest.mark.parametrize("bucket_rows", [3, 2048])
def test_copies_ties_and_small_buckets(spark, table, bucket_rows):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(30)] + ["Ünique", "x1"]
    text = lambda: draw.choice([" ", "-", "\n"]).join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=draw.randint(1, 40)))
    docs = [(i, text()) for i in range(400)] + [(1000 + i, "W3, w4; w5") for i in range(200)]
    items = [(i, text()) for i in range(40)] + [(50, "w5 w5 w3"), (51, "nowhere"), (52, None), (53, "")]
    df = spark.createDataFrame(items + items[:5], "item_id long, text string")
    ranks = ranking.rank_documents(table(docs).repartition(3), df, block_bytes=1000, bucket_rows=bucket_rows)
    assert found(ranks) == plain_ranks(docs, items) and ranks.count() == len(found(ranks))


def test_odd_rows(spark, table):
    items = spark.createDataFrame([(1, "fox"), (1, "dog"), (None, "fox")], "item_id long, text string")
    docs = [(None, "a fox"), (2, "a fox"), (2, "a fox"), (3, None), (4, ""), (5, "the dog"), (6, "dog " * 200_000)]
    rows = ranking.rank_documents(table(docs), items).collect()
    assert sorted((r["item_id"] or 0, r["rank"], r["doc_id"] or 0) for r in rows) == [
        (0, 1, 2), (0, 2, 2), (0, 3, 0), (1, 1, 2), (1, 1, 6), (1, 2, 2), (1, 2, 5), (1, 3, 0)
    ]
    assert ranking.rank_documents(table([]), items).count() == ranking.rank_documents(table(docs), items.limit(0)).count() == 0
