"""Addresses and numbers in these texts are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from statline.llm import personal_data as pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list:
    """The patterns as they stand, each over the whole text."""
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 14 <= len(digits) <= 19 and pii.passes_luhn(digits))
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                found.append((m.start(), m.end(), kind))
    return sorted(found, key=lambda s: (s[0], list(PATTERNS).index(s[2])))


def test_patterns_on_random_texts():
    draw = random.Random(6)
    pieces = ["a@b.c", "@", ".", "1", "255", "10.0.0.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", " ", "x_y", "é", "-", "+", "0", "\n"]
    for _ in range(4000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 14)))
        assert pii.pattern_spans(text) == plain_spans(text), text


def test_other_forms_of_a_number_are_found_and_lone_numbers_are_not(spark, table):
    train = [(i, f"call +1 (555) 010-{1000 + i} or write to me{i}@mail.test. again: +1 (555) 010-{1000 + i}, order {10**9 + 7919 * i}") for i in range(300)]
    field = pii.fit_field(table(train))
    text = "é call +1 (555) 010-2345 today. " + "word " * 500 + "the same: 555 010-2345. invoice 8812345678"
    rows = {r["doc_id"]: r for r in pii.find_personal_data(table([(1, text), (2, None), (3, ""), (None, "a@b.cd")]), field).collect()}
    assert [s["kind"] for s in rows[1]["found"]] == ["phone"]
    assert [text[s["start"] : s["end"]] for s in rows[1]["added"]] == ["555 010-2345"]
    assert rows[2]["found"] == rows[3]["found"] == rows[3]["added"] == [] and len(rows[None]["found"]) == 1


def made_up_notes(table):
    return table([(i, f"call +1 (555) 010-{1000 + i} or write to me{i}@mail.test. again: +1 (555) 010-{1000 + i}, order {10**9 + 7919 * i}") for i in range(300)])


@pytest.mark.parametrize("learned_from", ["notes", "sample"])
def test_every_short_form_gets_the_label_of_its_number(spark, table, data_root, learned_from):
    sample = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    field = pii.fit_field(made_up_notes(table) if learned_from == "notes" else sample)
    full, short, order = "+1 (555) 010-2345", "555 010-2345", "8812345678"
    for times in (1, 2, 5, 20, 100, 1000):
        for text in (f"{full} " + f"or {short} " * times + f"for order {order}", f"or {short} " * times + full + f" for order {order}"):
            mentions = pii.find_mentions(text, pii.pattern_spans(text))
            found = field.beliefs(mentions).argmax(axis=1)
            assert [pii.LABELS[k] for k in found] == ["phone"] * (times + 1), times
    assert pii.find_mentions(f"order {order} and order {order} again", []) is None


def test_beliefs_against_all_labellings():
    rng = np.random.default_rng(7)
    n, k = 5, len(pii.LABELS)
    field = pii.SkipChainField(rng.normal(0, 1, (3, k)), (c := rng.normal(0, 0.5, (k, k))) + c.T, np.eye(k))
    for skips, within in (([], 1e-4), ([(0, 2), (1, 4)], 0.1)):  # exact without loops
        links = np.array([(i, i + 1) for i in range(n - 1)])
        m = pii.Mentions([(i, i + 1) for i in range(n)], np.array([-1, -1, 3, -1, -1]), rng.normal(0, 1, (n, 3)), links, np.array(skips, int).reshape(-1, 2))
        own, want = m.features @ field.features, np.zeros((n, k))
        for labels in itertools.product(range(k), repeat=n):
            if labels[2] == 3:
                score = sum(own[i, y] for i, y in enumerate(labels) if i != 2)
                score += sum(field.chain[labels[i], labels[j]] for i, j in links) + sum(field.skip[labels[i], labels[j]] for i, j in skips)
                want[np.arange(n), labels] += np.exp(score)
        assert np.abs(field.beliefs(m) - want / want.sum(axis=1, keepdims=True)).max() < within


def test_without_anything_to_learn_from(table):
    field = pii.fit_field(table([]))
    assert pii.find_personal_data(table([]), field).count() == 0
