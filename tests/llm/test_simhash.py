from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

from statline.llm import queries, simhash
from statline.llm.components import connected_components


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes) and hashes)


def components(ids, near) -> list:
    """Smallest id reachable, by repeated search."""
    root = {}
    for start in sorted(ids):
        todo = [] if start in root else [start]
        while todo:
            i = todo.pop()
            if i not in root:
                root[i] = start
                todo += [j for j in ids if j not in root and near(i, j)]
    return root


def test_sample_against_all_pairs(spark, data_root, sample):
    prints = {d[0]: slow_fingerprint(d[1]) for d in sample}
    root = components(list(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    rows = queries.near_duplicate_documents(spark, f"{data_root}/sf0.01").collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {
        i: (f"{p:016x}", root[i]) for i, p in prints.items()
    }


def test_hashes_equal_the_engine_s_own(spark):
    row = spark.sql("SELECT xxhash64('aé b c d')").first()
    assert row[0] % 2**64 == xxh64_intdigest("aé b c d".encode(), 42)


def test_links_lose_no_pair(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    prints = set(map(int, centres))
    for c in centres:
        for _ in range(12):
            flips = rng.choice(64, rng.integers(1, 9), replace=False)
            prints.add(int(c) ^ sum(1 << int(f) for f in flips))
    root = components(sorted(prints, key=lambda p: p - 2**64 if p >> 63 else p), lambda i, j: (i ^ j).bit_count() <= 4)
    df = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in prints], "fingerprint long").repartition(5)
    for most in (1_000_000, 4):  # the second splits most anchors
        found = connected_components(simhash.fingerprint_links(df, 4, most)).collect()
        groups, expected = {}, {}
        for r in found:
            groups.setdefault(r["component"], set()).add(r["node"] % 2**64)
        for p, r in root.items():
            expected.setdefault(r, set()).add(p)
        assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_large_groups_are_joined_up():
    rng = np.random.default_rng(5)
    near = np.uint64(0b1011) ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64))
    far = rng.integers(0, 2**63, 5, dtype=np.uint64)
    prints = np.concatenate([near, far])
    label = simhash.group_links(np.zeros(len(prints), int), prints, 4)
    assert len(np.unique(label)) == 6


def test_odd_rows(table):
    rows = [(4, None), (2, ""), (9, " \t"), (None, "a b c d e"), (7, "A b C d e"), (7, "A b C d e"), (8, "solo"), (None, "alone here now yes")]
    found = simhash.near_duplicates(table(rows)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in found if r["component_id"] is not None) == [
        (0, 7), (2, 2), (4, 2), (7, 7), (7, 7), (8, 8), (9, 2)
    ]
    assert simhash.near_duplicates(table([])).count() == 0
    assert sorted(r["doc_id"] or 0 for r in simhash.one_of_each(table(rows)).collect()) == [0, 0, 2, 7, 8]


def test_texts_that_share_an_id_are_kept_or_dropped_on_their_own(table):
    rows = [(1, "a b c d e"), (2, "a b c d e"), (2, "quite another text than that"), (3, "one more here now"), (3, "one more here now")]
    kept = simhash.one_of_each(table(rows)).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == [rows[0], rows[2], rows[3]]


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("(id * 7919) % 1000003 AS a", "((id + 1) * 7919) % 1000003 AS b")
    found = connected_components(chain).collect()
    assert len(found) == 301 and {r["component"] for r in found} == {0}
