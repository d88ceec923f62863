"""Name the language of a text from averaged embeddings of its subwords.

Every run of three or four bytes of the lower-cased text is hashed to a
bucket with a learned vector; a text is the average of its vectors, and a
linear softmax on top gives the languages' probabilities.  Both layers are
trained by stochastic gradient descent on a bounded sample of labelled
documents.  Part of the sample is kept back to calibrate the probabilities
and the limits beyond which a text is rejected.

The softmax only compares known languages, and is as sure of a text in any
other one.  So a text must also look like its language: its subwords must be
about as common there as those of the texts kept back.  They are not in texts
of unknown languages, nor in those that are half in another language.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statline.llm.text import labelled_sample, map_batches

BUCKET_BITS = 13
SUBWORD_BYTES = (3, 4)
UNKNOWN = "und"
PIECE = 1 << 20
#: A text is never rejected for less strangeness; one that is half in another language has about 1.1.
LEAST_LIMIT = 0.9
#: Digits, marks and white space, which say little about a language.
NO_LETTERS = re.compile(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]+")


def subword_shares(text: bytes) -> np.ndarray:
    """Share of each bucket among the text's subwords (all of them, in pieces of bounded memory)."""
    data = np.frombuffer(b"  " + NO_LETTERS.sub(b" ", text.lower()) + b"  ", np.uint8)
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for start in range(0, len(data) - 3, PIECE):
        piece = data[start : start + PIECE + 3].astype(np.uint32)
        gram = piece[:-2] | piece[1:-1] << 8 | piece[2:] << 16
        for size in SUBWORD_BYTES:
            if size == 4:
                gram = gram[:-1] | piece[3:] << 24
            bucket = gram * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)
            counts += np.bincount(bucket, minlength=len(counts))
    return (counts / counts.sum()).astype(np.float32)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """Languages, each bucket's score for each of them, how usual it is there, and what calibration found."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    usual: np.ndarray
    most_strangeness: np.ndarray
    sharpness: float = 1.0
    least_confidence: float = 0.0

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        return _softmax(self.sharpness * (shares @ self.scores + self.bias))

    def strangeness(self, shares: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """How much rarer (in logarithms) a text's subwords are in each language than those of its own texts.

        Few subwords vary more, so the strangeness of short texts (`sizes` in bytes) counts less.
        """
        return -(shares @ self.usual) / (1 + 3 / np.sqrt(np.maximum(sizes, 1)))[:, None]


def usual_subwords(shares: np.ndarray, labels: np.ndarray, n_languages: int) -> np.ndarray:
    """Log share of each bucket in each language, less its mean over the language's own subwords."""
    own = np.stack([shares[labels == i].mean(axis=0) if (labels == i).any() else shares.mean(axis=0) for i in range(n_languages)], axis=1)
    logs = np.log(0.98 * own + 0.02 / len(own))
    return logs - (own * logs).sum(axis=0)


def train(shares: np.ndarray, labels: np.ndarray, n_languages: int, size: int = 16, epochs: int = 12,
          rate: float = 60.0, batch: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Embeddings times output layer, and bias, after gradient descent on the cross-entropy."""
    rng = np.random.default_rng(17)
    embeddings = rng.normal(0, 1, (shares.shape[1], size)).astype(np.float32)
    output, bias = np.zeros((size, n_languages), np.float32), np.zeros(n_languages, np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(labels))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            hidden = shares[rows] @ embeddings
            error = _softmax(hidden @ output + bias)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            into = error @ output.T
            output -= step * hidden.T @ error
            embeddings -= step * shares[rows].T @ into
            bias -= 0.1 * step * error.sum(axis=0)
    return embeddings @ output, bias


def calibrate(model: LanguageModel, shares: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> None:
    """Set the sharpness that makes held-back labels likeliest, and limits that held-back texts keep.

    A text is rejected if its language is likelier wrong than right, unless
    that is common among texts named rightly, or if it is clearly stranger
    than all but a hundredth of its language's texts.  A language with fewer
    than 5 texts kept back has no such limit.
    """
    if not len(labels):
        return
    at = np.arange(len(labels))
    losses = {}
    for sharpness in np.geomspace(0.25, 16, 25):
        model.sharpness = float(sharpness)
        losses[model.sharpness] = -np.log(model.probabilities(shares)[at, labels] + 1e-12).mean()
    model.sharpness = min(losses, key=losses.get)
    found = model.probabilities(shares)
    right = found.argmax(axis=1) == labels
    if right.any():
        model.least_confidence = min(0.5, float(np.quantile(found.max(axis=1)[right], 0.005)))
    strangeness = model.strangeness(shares, sizes)[at, labels]
    for i in range(len(model.languages)):
        own = strangeness[labels == i]
        if len(own) >= 5:
            model.most_strangeness[i] = max(LEAST_LIMIT, 1.25 * np.quantile(own, 0.99))


def fit_language_model(docs: DataFrame, per_language: int = 500) -> LanguageModel:
    """Learn from text and non-null lang of up to `per_language` documents of each language.

    Subwords are counted where the texts are; each sampled document sends
    the driver one bounded row of counts.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [subword_shares(t) for t in batch["text"].to_pylist()]
        return pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "lang": batch["lang"],
            "size": pa.array([len(t) for t in batch["text"].to_pylist()], pa.int64()),
            "buckets": pa.array([np.flatnonzero(r).astype(np.uint16).tobytes() for r in rows], pa.binary()),
            "shares": pa.array([r[r > 0].tobytes() for r in rows], pa.binary()),
        })

    sample = labelled_sample(docs.select("doc_id", "lang"), docs, "lang", per_language)
    sample = sample.withColumn("doc_id", F.col("doc_id").cast("string"))
    counted = map_batches(sample, count, "doc_id string, lang string, size long, buckets binary, shares binary")
    rows = sorted(counted.dropDuplicates(["doc_id"]).collect(), key=lambda r: r["doc_id"])
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        none = np.zeros((1 << BUCKET_BITS, 0), np.float32)
        return LanguageModel([], none, none[0], none, none[0])
    shares = np.zeros((len(rows), 1 << BUCKET_BITS), np.float32)
    for i, r in enumerate(rows):
        shares[i, np.frombuffer(r["buckets"], np.uint16)] = np.frombuffer(r["shares"], np.float32)
    labels = np.array([languages.index(r["lang"]) for r in rows])
    sizes = np.array([r["size"] for r in rows])
    kept_back = np.arange(len(rows)) % 5 == 4
    known = shares[~kept_back], labels[~kept_back], len(languages)
    model = LanguageModel(languages, *train(*known), usual_subwords(*known), np.full(len(languages), np.inf))
    calibrate(model, shares[kept_back], sizes[kept_back], labels[kept_back])
    return model


def _name(model: LanguageModel, text: bytes | None) -> tuple[str, float, bool]:
    """Language, its probability, and whether to reject the text."""
    if text is None or not model.languages:
        return UNKNOWN, 0.0, True
    shares = subword_shares(text)[None, :]
    found = model.probabilities(shares)[0]
    best = int(found.argmax())
    strange = model.strangeness(shares, np.array([len(text)]))[0, best] > model.most_strangeness[best]
    return model.languages[best], float(found[best]), bool(strange or found[best] < model.least_confidence)


def _with_letters(text: Column) -> Column:
    """The text as bytes; null if it has no letter."""
    return F.when(text.rlike(r"\p{L}"), text.cast("binary"))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) of every document.

    A text that is null or has no letter is `und` with score 0 and rejected,
    as is every text if the model knows no language.  Other texts get their
    likeliest known language; `rejected` says that its calibrated probability
    is too low to rely on, or that the text does not look like that language.
    Only the id and the text are read.
    """

    def name(batch: pa.RecordBatch) -> pa.RecordBatch:
        named = [_name(model, text) for text in batch["text"].to_pylist()]
        columns = zip(("lang_pred", "score", "rejected"), (pa.string(), pa.float64(), pa.bool_()))
        found = {c: pa.array([row[i] for row in named], kind) for i, (c, kind) in enumerate(columns)}
        return pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"]} | found)

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", _with_letters(F.col("text")).alias("text"))
    return map_batches(rows, name, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of `docs`, unchanged, whose language is not rejected."""

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        return pd.Series([not _name(model, text)[2] for text in texts])

    return docs.filter(known(_with_letters(F.col("text"))))
