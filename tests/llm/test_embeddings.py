from __future__ import annotations

import numpy as np
import pytest

from statline.llm import embeddings


def all_links(rows, least: float) -> dict:
    """vec_id -> (links, component) by comparing all pairs of one label."""
    ids = [r[0] for r in rows]
    unit = lambda v: np.array(v, float) / np.linalg.norm(np.array(v, float))
    good = [r[2] is not None and r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1]) for r in rows]
    near = {i: set() for i in ids}
    for a, (i, v, label) in enumerate(rows):
        for b, (j, w, other) in enumerate(rows):
            if a != b and good[a] and good[b] and label == other and len(v) == len(w) and unit(v) @ unit(w) >= least:
                near[i].add(j)
    out, seen = {}, {}
    for start in sorted(ids):
        todo = [start]
        while todo:
            i = todo.pop()
            if i not in seen:
                seen[i] = start
                todo += near[i]
    return {i: (len(near[i] - {i}), seen[i]) for i in ids}


@pytest.mark.parametrize("most_in_group", [2000, 6])
def test_against_all_pairs(spark, most_in_group):
    rng = np.random.default_rng(4)
    rows = []
    for centre in rng.normal(size=(30, 20)):
        for _ in range(int(rng.integers(1, 9))):
            v = centre + rng.normal(size=20) * rng.choice([0.0, 0.02, 0.08, 0.3])
            rows.append((len(rows), [float(x) for x in v * rng.choice([1, 5])], int(rng.integers(0, 2))))
    n = len(rows)
    rows += [(n, None, 1), (n + 1, [0.0] * 20, 1), (n + 2, [float("nan")] * 20, 1), (n + 3, rows[0][1], None), (n + 4, [None] * 20, 1)]
    rows += [(n + 5, [1.0, 0.0], 0), (n + 6, [2.0, 0.0], 0), (n + 7, [1.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in embeddings.near_duplicates(df, 0.98, most_in_group).collect()}
    expected = all_links(rows, 0.98)
    links = sum(x[0] for x in expected.values())
    assert all(found[i]["n_links"] <= expected[i][0] for i in expected)
    assert sum(r["n_links"] for r in found.values()) >= 0.97 * links > 0
    assert sum(found[i]["component_id"] == expected[i][1] for i in expected) >= 0.97 * len(expected)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())


def test_repeated_rows_and_empty_table(spark):
    kind = "vec_id long, embedding array<float>, label int"
    rows = [(3, [1.0, 2.0], 1), (3, [1.0, 2.0], 1), (5, [1.0, 2.0], 1), (None, [1.0, 2.0], 1)]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, kind)).collect()
    assert sorted((r["vec_id"] or 0, r["n_links"], r["component_id"]) for r in found) == [(0, 1, 3), (3, 1, 3), (3, 1, 3), (5, 1, 3)]
    assert embeddings.near_duplicates(spark.createDataFrame([], kind)).count() == 0
