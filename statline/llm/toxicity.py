"""Score how likely a text is toxic with a factorization machine over its words.

Words are hashed to buckets.  Each bucket has a weight and a short vector;
two words of one text add the product of their vectors to its score, so the
model learns pairs that are toxic together though neither is alone, which
additive weights cannot express.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statline.llm.text import labelled_sample, map_batches

BUCKET_BITS = 18
MARKS = b".,;:!?\"'()[]{}<>|*#$%&/\\=+_~^`"
MARKS_TO_SPACES = bytes.maketrans(MARKS, b" " * len(MARKS))


#: Words of one stem share these first bytes.
STEM_BYTES = (4, 6)


def terms(text: bytes) -> np.ndarray:
    """Buckets of the distinct lower-case words of a whole text, and of their first bytes."""
    words = set(text.lower().translate(MARKS_TO_SPACES).split())
    for size in STEM_BYTES:
        words |= {b"%b-" % w[:size] for w in words if len(w) > size}
    found = np.fromiter(map(crc32, words), np.uint32, len(words)) >> np.uint32(32 - BUCKET_BITS)
    return np.unique(found).astype(np.int32)


@dataclass
class ToxicityModel:
    """Bias, weight and vector of each bucket."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, buckets: np.ndarray) -> float:
        """Probability that a text with these terms is toxic."""
        v = self.vectors[buckets]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum())
        raw = self.bias + float(self.weights[buckets].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(raw, -40, 40))))


def _telling(texts: list[np.ndarray], labels: np.ndarray, least: float = 3.0) -> np.ndarray:
    """Which buckets are so much commoner in one class that chance is no likely reason.

    The others (most words of a long text) would only add noise.  The test
    is the difference of the classes' shares in its standard errors.
    """
    count = lambda kind: np.bincount(
        np.concatenate([np.zeros(0, np.int32), *(t for t, y in zip(texts, labels) if y == kind)]), minlength=1 << BUCKET_BITS
    )
    with_it, without, n = count(1), count(0), np.array([(labels == 1).sum(), (labels == 0).sum()])
    share = (with_it + without + 1) / (n.sum() + 2)
    spread = np.sqrt(share * (1 - share) * (1 / np.maximum(n, 1)).sum())
    difference = np.abs(with_it / max(n[0], 1) - without / max(n[1], 1))
    return (difference >= least * spread) & (with_it + without >= 3)


def _can_tell(off: np.ndarray, spread: np.ndarray, least: float) -> bool:
    """Whether any of these texts together could be off by `least` standard errors; if not, no pair within them is.

    No k texts are off by more than the k largest, nor spread less than the k smallest.
    """
    errors = np.sqrt(np.cumsum(np.sort(spread)) + 1)
    farthest = lambda side: np.cumsum(np.sort(np.maximum(side, 0))[::-1])
    return bool(len(off)) and bool((np.maximum(farthest(off), farthest(-off)) >= least * errors).any())


def _telling_in_pairs(texts: list[np.ndarray], labels: np.ndarray, scores: np.ndarray, least: float = 6.0, block: int = 1024) -> np.ndarray:
    """Which buckets, each perhaps as common in both classes, form pairs that tell what `scores` miss.

    Tested is how far the scores are off in the texts that have both
    of a pair, in standard errors.  All pairs are tested, so the limit is
    higher than for single buckets; no pair in fewer than least^2 / 4 texts
    is off that far by scores near a half.
    """
    found = np.zeros(1 << BUCKET_BITS, bool)
    common = np.flatnonzero(np.bincount(np.concatenate([np.zeros(0, np.int32), *texts]), minlength=len(found)) >= least**2 / 4)
    place = np.full(len(found), -1)
    place[common] = np.arange(len(common))
    has = np.zeros((len(texts), len(common)), bool)
    for row, text in enumerate(texts):
        at = place[text]
        has[row, at[at >= 0]] = True
    off, spread = (labels - scores)[:, None].astype(np.float32), (scores * (1 - scores))[:, None]
    unsure = np.flatnonzero((np.abs(off) > 0.01)[:, 0])  # the others add next to nothing
    has, off, spread = has[unsure], off[unsure], spread[unsure]
    able = np.array([_can_tell(off[own, 0], spread[own, 0], least) for own in has.T], bool)
    has, common = has[:, able], common[able]
    for a in range(0, len(common), block):
        left = has[:, a : a + block].astype(np.float32)
        for b in range(a, len(common), block):
            right = has[:, b : b + block].astype(np.float32)
            telling = np.abs((left * off).T @ right) >= least * np.sqrt((left * spread).T @ right + 1)
            found[common[a : a + block][telling.any(axis=1)]] = True
            found[common[b : b + block][telling.any(axis=0)]] = True
    return found


def train(texts: list[np.ndarray], labels: np.ndarray) -> ToxicityModel:
    """Fit on the buckets that tell by themselves, then also on those that tell in pairs what is left."""
    telling = _telling(texts, labels)
    # Each half is scored by a model of the other: a model may know its own texts by heart.
    scores, half = np.zeros(len(texts), np.float32), np.random.default_rng(17).permutation(len(texts)) % 2
    for own in (0, 1):
        others = np.flatnonzero(half != own)
        model = _descend([texts[i] for i in others], labels[others], telling)
        for i in np.flatnonzero(half == own):
            scores[i] = model.score(texts[i])
    return _descend(texts, labels, telling | _telling_in_pairs(texts, labels, scores))


def _descend(texts: list[np.ndarray], labels: np.ndarray, telling: np.ndarray, size: int = 4, epochs: int = 12,
             rate: float = 0.1, shrink: float = 1e-4, batch: int = 64) -> ToxicityModel:
    """Fit the telling buckets by gradient descent with a step of its own for every bucket (AdaGrad)."""
    rng = np.random.default_rng(17)
    n = 1 << BUCKET_BITS
    texts = [t[telling[t]] for t in texts]
    # Columns: the weight, then the vector.
    params = np.concatenate([np.zeros((n, 1)), rng.normal(0, 0.01, (n, size))], axis=1).astype(np.float32)
    seen, bias, bias_seen = np.full(params.shape, 1e-6, np.float32), 0.0, 1e-6
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = [i for i in order[at : at + batch] if len(texts[i])]
            bare = [i for i in order[at : at + batch] if not len(texts[i])]
            bias_slope = float((1 / (1 + np.exp(-bias)) - labels[bare]).sum())
            bias_seen += bias_slope**2
            bias -= rate * bias_slope / bias_seen**0.5
            if not rows:
                continue
            lengths = np.array([len(texts[i]) for i in rows])
            buckets = np.concatenate([texts[i] for i in rows])
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            p = params[buckets]
            sums = np.add.reduceat(p, starts)
            squares = np.add.reduceat(p[:, 1:] ** 2, starts)
            raw = bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(raw, -40, 40))) - labels[rows]).astype(np.float32)
            slope = np.repeat(sums, lengths, axis=0) - p
            slope[:, 0] = 1
            slope = slope * np.repeat(error, lengths)[:, None] + shrink * p
            by_bucket = np.argsort(buckets, kind="stable")
            touched, first = np.unique(buckets[by_bucket], return_index=True)
            total = np.add.reduceat(slope[by_bucket], first)
            seen[touched] += total**2
            params[touched] -= rate * total / np.sqrt(seen[touched])
            bias_seen += float(error.sum()) ** 2
            bias -= rate * float(error.sum()) / bias_seen**0.5
    params[~telling] = 0
    return ToxicityModel(float(bias), params[:, 0].copy(), params[:, 1:].copy())


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> ToxicityModel:
    """Learn from the texts of up to `per_label` toxic and as many other documents.

    `labels` has (doc_id, toxic), 0 or 1; rows with nulls are left out.
    Terms are hashed where the texts are read, and one bounded row of
    buckets a document reaches the driver.  Without labels of both kinds
    every text gets the score that its few labels suggest.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = pa.array([terms(t).tobytes() for t in batch["text"].to_pylist()], pa.binary())
        return pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "terms": found})

    sample = labelled_sample(labels.select("doc_id", labels["toxic"].cast("int")), docs, "toxic", per_label)
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = map_batches(sample, count, f"doc_id {kind}, toxic int, terms binary")
    rows = sorted(counted.dropDuplicates(["doc_id"]).collect(), key=lambda r: str(r["doc_id"]))
    return train([np.frombuffer(r["terms"], np.int32) for r in rows], np.array([float(r["toxic"]) for r in rows]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every document, from its whole text alone; a null text counts as empty."""

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [model.score(terms(t or b"")) for t in batch["text"].to_pylist()]
        return pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": pa.array(scores, pa.float64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", docs["text"].cast("binary").alias("text")), score, f"doc_id {kind}, score double")
