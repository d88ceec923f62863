from __future__ import annotations

import hashlib
from collections import defaultdict

from statline.llm import lines, queries

SPACES = " \t\n\x0b\f\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def without_repeats(docs) -> dict:
    """doc_id -> (number of lines, lines left), by a dictionary of all keys."""
    holders = defaultdict(set)
    for i, text, *_ in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text, *_ in docs:
        own = (text or "").split("\n")
        out[i] = len(own), [x for x in own if len(key(x)) < 10 or min(holders[key(x)]) == i]
    return out


def test_sample_against_dictionary(spark, data_root, sample):
    expected = {
        i: (n, n - len(left), hashlib.sha256("\n".join(left).encode()).hexdigest())
        for i, (n, left) in without_repeats(sample).items()
    }
    rows = queries.documents_without_repeated_lines(spark, f"{data_root}/sf0.01").collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == expected
    assert sum(r["n_dropped"] for r in rows) > 0


def test_odd_lines(table):
    docs = [
        (5, "  Shared LINE here\nown\nshared line here\r\n"), (3, "first\nSHARED line here\t"), (9, "shared line here"),
        (4, None), (6, ""), (7, "\n\n"), (8, "Éshared line x\néshared line x"), (10, "éSHARED line x\nlast"),
        (11, "same same same\nsame same same"), (12, "too short\nToo Short"), (13, "too short"),
    ]
    found = {r["doc_id"]: r for r in lines.drop_repeated_lines(table(docs)).collect()}
    for i, (n, left) in without_repeats(docs).items():
        assert (found[i]["n_lines"], found[i]["n_dropped"]) == (n, n - len(left)), i
        assert (found[i]["text"] or "") == "\n".join(left)
    assert found[5]["size"] == 7


def test_rows_without_or_with_the_same_id(table):
    docs = table([(1, "a line that is shared"), (None, "a line that is shared"), (2, "a line that is shared\nb"), (2, "other\na line that is shared"), (2, "b")])
    rows = sorted((r["doc_id"] or 0, r["text"]) for r in lines.drop_repeated_lines(docs).collect())
    assert rows == [(0, "a line that is shared"), (1, "a line that is shared"), (2, "b"), (2, "b"), (2, "other")]
    assert lines.drop_repeated_lines(table([])).count() == 0
