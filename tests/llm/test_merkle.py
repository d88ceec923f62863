from __future__ import annotations

import random

from statline.llm import merkle


def test_pieces_hold_the_whole_text():
    draw = random.Random(1)
    for _ in range(500):
        text = "".join(draw.choices("ab .!?\n\r\té", k=draw.randint(0, 300)))
        tree = merkle.text_tree(text)
        assert tree.size == len(text)
        assert merkle.text_tree(text) == tree
        other = text + "x"
        assert merkle.text_tree(other).digest != tree.digest


def test_an_edit_is_located():
    lines = [f"Line {i} says this. And number {i * i} follows." for i in range(200)]
    old = "\n".join(lines)
    lines[120] = lines[120].replace("follows", "precedes")
    new = "\n".join(lines)
    (start, end), = merkle.changed_spans(merkle.text_tree(new), merkle.text_tree(old))
    assert "precedes" in new[start:end] and end - start <= 65
    assert merkle.likeness(merkle.text_tree(new), merkle.text_tree(old)) > 0.99


def test_versions_side_by_side(spark):
    rows = [(1, "one. two.", "one. three."), (2, None, ""), (3, "", "a"), (None, "same", "same"), (1, "one. two.", "zero")]
    df = spark.createDataFrame(rows, "doc_id long, text string, other string")
    found = merkle.compare_versions(df, ["other"]).collect()
    assert [r["near_other"] for r in found][1:] == [1.0, 0.0, 1.0, 0.0] and 0 < found[0]["near_other"] < 1
    assert found[0]["fingerprint"] == found[4]["fingerprint"] != found[0]["other_fingerprint"]
    assert merkle.fingerprint_documents(df.limit(0)).count() == 0
