"""Find personal data: e-mail and IP addresses, card and phone numbers.

Patterns find what is written in full.  People also repeat a number or an
address in another form further on, which no pattern can tell from other
numbers.  A skip-chain conditional random field decides on those: besides
neighbours, it links mentions with the same last digits or the same mailbox
anywhere in the document, and loopy message passing makes their labels agree
where the evidence allows.  Its potentials are learned from the patterns' own
finds in a bounded sample of documents.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.llm.text import map_batches

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)

MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number is tried from its first digit only: from a later one it fails the same way.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Other mentions: numbers of seven digits or more, and words with an at sign.
MENTION = re.compile(r"[0-9](?:[\x20().-]{0,2}[0-9]){6,}|(?<![^\s@])[^\s@]+@[^\s@]+")
NOT_DIGITS = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """The check digit of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int, str]]:
    """Addresses from left to right: from each at sign back over the mailbox, then on over the host."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in MAILBOX:
            start -= 1
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            last = host.end()
            found.append((start, last, "email"))
        at = text.find("@", max(at + 1, last))
    return found


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of everything the patterns find, by start, then kind."""
    found = _emails(text)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
            found.append((m.start(), m.end(), "ip"))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := NOT_DIGITS.sub("", m[0])) <= 19 and passes_luhn(digits):
            found.append((m.start(), m.end(), "card"))
    for m in PHONE.finditer(text):
        if 10 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
            found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


@dataclass
class Mentions:
    """The field's nodes in text order, their labels so far (-1: open) and the links between them."""

    spans: list[tuple[int, int]]
    labels: np.ndarray
    features: np.ndarray
    chain: np.ndarray
    skips: np.ndarray


def _describe(text: str, start: int, end: int) -> tuple[str, list[float]]:
    """What similar mentions share, and the features of one."""
    said = text[start:end]
    digits = NOT_DIGITS.sub("", said)
    mail = "@" in said
    key = said.partition("@")[0].lower() if mail else digits[-7:]
    n = len(digits)
    inside_word = (start > 0 and text[start - 1].isalnum()) or (end < len(text) and text[end].isalnum())
    return key, [
        1.0, mail, not mail and n < 10, not mail and 10 <= n <= 13, not mail and n >= 14,
        not mail and 14 <= n <= 19 and passes_luhn(digits), said.count(".") == 3, inside_word,
    ]


def find_mentions(text: str, spans: list[tuple[int, int, str]]) -> Mentions | None:
    """Pattern finds and the open mentions that resemble one of them; None if none is open.

    What resembles no find is left to the patterns.  Each mention
    is linked with the one before it and with the last similar one, an open
    one also with the nearest similar one that a pattern found.  So links grow
    with the mentions, not with their pairs, and no open mention is far from
    the evidence, however often a number is repeated.
    """
    nodes = [(s, e, LABELS.index(k)) for s, e, k in spans]
    taken, at = sorted((s, e) for s, e, _ in spans), 0
    for m in MENTION.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            nodes.append((m.start(), m.end(), -1))
    if not any(label < 0 for _, _, label in nodes):
        return None
    nodes.sort()
    described = [_describe(text, s, e) for s, e, _ in nodes]
    sure = {described[i][0] for i, node in enumerate(nodes) if node[2] >= 0}
    keep = [i for i in range(len(nodes)) if described[i][0] in sure]
    if not any(nodes[i][2] < 0 for i in keep):
        return None
    last, found, skips = {}, defaultdict(list), set()
    for new, i in enumerate(keep):
        key = described[i][0]
        if key in last:
            skips.add((last[key], new))
        last[key] = new
        if nodes[i][2] >= 0:
            found[key].append(new)
    for new, i in enumerate(keep):
        if nodes[i][2] < 0:
            alike = found[described[i][0]]
            after = bisect(alike, new)
            nearest = min(alike[max(after - 1, 0) : after + 1], key=lambda j: abs(j - new))
            skips.add((min(nearest, new), max(nearest, new)))
    return Mentions(
        [nodes[i][:2] for i in keep],
        np.array([nodes[i][2] for i in keep]),
        np.array([described[i][1] for i in keep], float),
        np.array([(i, i + 1) for i in range(len(keep) - 1)], int).reshape(-1, 2),
        np.array(sorted(skips), int).reshape(-1, 2),
    )


@dataclass
class SkipChainField:
    """Log potentials: of a label given features, of two neighbours' labels, of two similar mentions' labels."""

    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def beliefs(self, m: Mentions, precision: float = 1e-6) -> np.ndarray:
        """Each mention's label probabilities after loopy message passing; known labels stay.

        Messages pass until they change no more.  Where loops make them
        swing, ever smaller steps bring them to rest.
        """
        own = m.features @ self.features
        known = m.labels >= 0
        own[known] = -1e9  # beyond what any number of neighbours can outweigh
        own[known, m.labels[known]] = 0.0
        links = np.concatenate([m.chain, m.skips])
        pair = np.concatenate([np.repeat(self.chain[None], len(m.chain), 0), np.repeat(self.skip[None], len(m.skips), 0)])
        source, target = np.concatenate([links, links[:, ::-1]]).T
        pair = np.concatenate([pair, pair])
        back = np.roll(np.arange(len(source)), len(links))
        sent = np.zeros((len(source), len(LABELS)))
        total, step, turn, change = own, 0.5, 0, np.inf
        while change > precision:
            into = (total[source] - sent[back])[:, :, None] + pair
            top = into.max(axis=1, keepdims=True)
            new = top[:, 0] + np.log(np.exp(into - top).sum(axis=1))
            move = step * (new - new.max(axis=1, keepdims=True) - sent)
            sent, change, turn = sent + move, np.abs(move).max(initial=0.0), turn + 1
            # A chain needs a turn for each of its mentions at most.
            step = step if turn < 50 + 2 * len(own) else 0.8 * step
            total = own.copy()
            np.add.at(total, target, sent)
        e = np.exp(total - total.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def train_field(documents: list[tuple[list[int], list[list[float]], list[str]]], steps: int = 300, rate: float = 0.5) -> SkipChainField:
    """Learn potentials by pseudo-likelihood: each label given its features and the labels it is linked with.

    `documents` holds labels, features and keys of each document's mentions.
    The potentials start from similar mentions agreeing, and stay near that
    where the sample says little.
    """
    k, size = len(LABELS), 8
    rows, labels = [np.zeros((0, size + 2 * k))], [np.zeros(0, int)]
    for own, features, keys in documents:
        around, last = np.zeros((len(own), 2 * k)), {}
        for i, key in enumerate(keys):
            if i:
                around[i, own[i - 1]] += 1
                around[i - 1, own[i]] += 1
            if key in last:
                around[i, k + own[last[key]]] += 1
                around[last[key], k + own[i]] += 1
            last[key] = i
        rows.append(np.concatenate([np.array(features, float).reshape(-1, size), around], axis=1))
        labels.append(np.array(own, int))
    x, y = np.concatenate(rows), np.concatenate(labels)
    prior = np.concatenate([np.zeros((size + k, k)), 6 * np.eye(k)])
    weights = prior.copy()
    for _ in range(steps if len(y) else 0):
        raw = x @ weights
        p = np.exp(raw - raw.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(len(y)), y] -= 1
        weights -= rate * (x.T @ p / len(y) + 0.01 * (weights - prior))
    even = lambda block: (block + block.T) / 2
    return SkipChainField(weights[:size], even(weights[size : size + k]), even(weights[size + k :]))


def fit_field(docs: DataFrame, documents: int = 2000, mentions: int = 200) -> SkipChainField:
    """Learn from the patterns' finds, and the other mentions beside them, in up to `documents`
    documents with digits or at signs, the first `mentions` of each; ids with small hashes are taken.

    Mentions that resemble a find of their document say nothing about what
    other numbers look like: they are what the field has to decide on.
    """

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for text in batch["text"].to_pylist():
            found = {(s, e): LABELS.index(k) for s, e, k in pattern_spans(text)}
            covered = sorted(found)
            free = [m.span() for m in MENTION.finditer(text) if not any(s < m.end() and m.start() < e for s, e in covered[:mentions])]
            sure = {_describe(text, *span)[0] for span in found}
            nodes = sorted([*found.items(), *((span, 0) for span in free if _describe(text, *span)[0] not in sure)])[:mentions]
            described = [_describe(text, *span) for span, _ in nodes]
            out.append({"labels": [y for _, y in nodes], "features": [[float(v) for v in f] for _, f in described], "keys": [key for key, _ in described]})
        kind = pa.struct({"labels": pa.list_(pa.int32()), "features": pa.list_(pa.list_(pa.float64())), "keys": pa.list_(pa.string())})
        return pa.RecordBatch.from_pydict({"turn": batch["turn"], "mentions": pa.array(out, kind)})

    chosen = (
        docs.select(F.xxhash64("doc_id").alias("turn"), "doc_id", F.col("text").rlike("[0-9]{7}|@|[0-9]-[0-9]").alias("some"))
        .filter("some AND doc_id IS NOT NULL").select("turn", "doc_id").distinct().orderBy("turn", "doc_id").limit(documents)
    )
    texts = docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    schema = "turn long, mentions struct<labels: array<int>, features: array<array<double>>, keys: array<string>>"
    rows = map_batches(texts.select("turn", "text"), read, schema).dropDuplicates(["turn"]).orderBy("turn").collect()
    return train_field([(r["mentions"]["labels"], r["mentions"]["features"], r["mentions"]["keys"]) for r in rows])


def find_personal_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """(doc_id, found, added) of every document: arrays of (kind, start, end), in code points, end exclusive.

    `found` holds the patterns' spans, `added` those that the field labels as
    well; both are sorted by start, then kind.  A null text has none.
    """

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, added = [], []
        for text in batch["text"].to_pylist():
            spans = pattern_spans(text or "")
            more = []
            if text and (mentions := find_mentions(text, spans)):
                beliefs = field.beliefs(mentions)
                for (start, end), label, belief in zip(mentions.spans, mentions.labels, beliefs):
                    if label < 0 and belief.argmax() and belief.max() > 0.5:
                        more.append((start, end, LABELS[belief.argmax()]))
            found.append([{"kind": k, "start": s, "end": e} for s, e, k in spans])
            added.append([{"kind": k, "start": s, "end": e} for s, e, k in more])
        kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))
        return pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "found": pa.array(found, kind), "added": pa.array(added, kind)})

    kind, spans = docs.schema["doc_id"].dataType.simpleString(), "array<struct<kind: string, start: long, end: long>>"
    return map_batches(docs.select("doc_id", "text"), find, f"doc_id {kind}, found {spans}, added {spans}")
