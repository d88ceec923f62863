"""Document fingerprints that also tell where two versions differ.

A text is a tree: pieces of sentences, paragraphs (lines), sections (a few
paragraphs, closed where a paragraph's own digest says so, so that an edit
moves no later section), and a root.  Every node's digest is made of its
children's, so equal roots mean equal texts, and only branches with other
digests have to be followed to find an edit.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from statline.llm.text import map_batches

#: Up to 64 characters of a sentence with the marks and blanks that end it; every character is in a piece.
PIECE = re.compile(r"[^.!?]{1,64}[.!?]*\s*|[.!?]+\s*")
SECTION_PARAGRAPHS = 8


class Node(NamedTuple):
    """A part of a text: its digest, length in characters, and parts."""

    digest: bytes
    size: int
    parts: tuple = ()


def _join(parts: list[Node]) -> Node:
    return Node(xxh3_128_digest(b"".join([p.digest for p in parts])), sum([p.size for p in parts]), tuple(parts))


def text_tree(text: str) -> Node:
    """The tree of a whole text; its root's digest is the fingerprint."""
    lines = text.split("\n")
    sections, open_section = [], []
    for number, line in enumerate(lines):
        pieces = PIECE.findall(line if number == len(lines) - 1 else line + "\n")
        paragraph = _join([Node(xxh3_128_digest(p), len(p)) for p in pieces])
        open_section.append(paragraph)
        if paragraph.digest[0] % SECTION_PARAGRAPHS == 0:
            sections.append(_join(open_section))
            open_section = []
    return _join(sections + [_join(open_section)] if open_section else sections)


def changed_spans(new: Node, old: Node) -> list[tuple[int, int]]:
    """(start, end) of each piece of `new` that `old` does not have, in characters.

    Follows only branches whose digests the other tree lacks.
    """
    if new.digest == old.digest:
        return []
    ours, theirs = [(0, new)], [old]
    while ours and ours[0][1].parts:
        have = Counter([part.digest for node in theirs for part in node.parts])
        left = []
        for start, node in ours:
            for part in node.parts:
                if have[part.digest] > 0:
                    have[part.digest] -= 1
                else:
                    left.append((start, part))
                start += part.size
        others = []
        for node in theirs:
            for part in node.parts:
                if have[part.digest] > 0:
                    have[part.digest] -= 1
                    others.append(part)
        ours, theirs = left, others
    return [(start, start + node.size) for start, node in ours if node.size]


def likeness(a: Node, b: Node) -> float:
    """Share of both texts' characters in parts that both have, 0 to 1; 1 for equal texts."""
    if a.digest == b.digest:
        return 1.0
    shared = a.size - sum(end - start for start, end in changed_spans(a, b))
    return 2 * shared / (a.size + b.size)


def compare_versions(texts: DataFrame, others: list[str]) -> DataFrame:
    """(doc_id, fingerprint, and for each other column c: c_fingerprint, near_c).

    `texts` has doc_id, text and the columns in `others`, each another text to
    hold against the row's own.  Null texts count as empty; the fingerprint
    is 32 hex digits, near_c the likeness of the two trees.
    """

    names = ["fingerprint", *(name for c in others for name in (f"{c}_fingerprint", f"near_{c}"))]

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for row in zip(*(batch[c] for c in ("text", *others))):  # the trees of one row at a time
            own, *trees = (text_tree(t.as_py() or "") for t in row)
            rows.append([own.digest.hex(), *(v for t in trees for v in (t.digest.hex(), likeness(own, t)))])
        kinds = [pa.float64() if n.startswith("near_") else pa.string() for n in names]
        found = {n: pa.array([r[i] for r in rows], kind) for i, (n, kind) in enumerate(zip(names, kinds))}
        return pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"]} | found)

    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, fingerprint string" + "".join(f", {c}_fingerprint string, near_{c} double" for c in others)
    return map_batches(texts.select("doc_id", "text", *others), compare, schema)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every document; equal texts have equal fingerprints."""
    return compare_versions(docs, [])
