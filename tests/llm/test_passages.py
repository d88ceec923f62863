from __future__ import annotations

import hashlib

import numpy as np
import pytest

from statline.llm import passages, queries


def without_passages(docs, window: int) -> dict:
    """doc_id -> (words, words left), by a dictionary of all windows."""
    owner: dict = {}
    cut = {i: (text or "").encode().split() for i, text, *_ in docs}
    for i in sorted(cut):
        for at in range(len(cut[i]) - window + 1):
            owner.setdefault(tuple(cut[i][at : at + window]), i)
    out = {}
    for i, words in cut.items():
        gone = set()
        for at in range(len(words) - window + 1):
            if owner[tuple(words[at : at + window])] < i:
                gone.update(range(at, at + window))
        out[i] = len(words), [w for n, w in enumerate(words) if n not in gone]
    return out


def test_sample_against_dictionary(spark, data_root, sample):
    expected = {
        i: (n, n - len(left), hashlib.sha256(b" ".join(left)).hexdigest()) for i, (n, left) in without_passages(sample, 50).items()
    }
    rows = queries.documents_without_repeated_passages(spark, f"{data_root}/sf0.01").collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == expected
    assert sum(r["n_removed"] for r in rows) > 0


@pytest.mark.parametrize("window", [3, 12])
def test_overlapping_edited_and_periodic_texts(table, window):
    rng = np.random.default_rng(window)
    stock = [" ".join(rng.choice(list("abcdé"), 40)) for _ in range(4)]
    docs = []
    for i in range(60):
        text = " ".join(rng.choice(stock, 3)).split()
        for at in rng.integers(0, len(text), 4):
            text[at] = "x" * int(rng.integers(1, 4))
        docs.append((int(i * 7 % 61), "\n".join(text)))
    docs += [(100, "a " * 90), (101, "b " + "a " * 70), (102, None), (103, ""), (104, "a b"), (105, "a b " * 30), (106, "b a " * 30)]
    found = {r["doc_id"]: r for r in passages.remove_repeated_passages(table(docs), window).collect()}
    for i, (n, left) in without_passages(docs, window).items():
        assert (found[i]["n_words"], found[i]["text"]) == (n, b" ".join(left).decode()), i


def test_rows_without_or_with_the_same_id(table):
    text = "one two three four five six"
    docs = table([(2, text), (2, "zero " + text), (None, text), (5, text + " seven"), (5, text + " seven")])
    rows = sorted((r["doc_id"] or 0, r["text"]) for r in passages.remove_repeated_passages(docs, 4).collect())
    assert rows == [(0, text), (2, text), (2, "zero " + text), (5, "seven"), (5, "seven")]
    assert passages.remove_repeated_passages(table([]), 4).count() == 0
