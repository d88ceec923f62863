"""Remove long passages that an earlier document has word for word.

A window is a fixed number of consecutive words.  Comparing all windows of a
corpus would move several times its size, so windows are compared in runs:
each window picks the smallest hash among its short word sequences (its
anchor), neighbours mostly pick the same one, and equal windows always do.
Only runs whose anchor two documents share go further.  If all of an
anchor's runs are equal, whole runs are repeats; only where they differ, at
the ends of shared passages and around edits, are single windows compared.
The result is exact (up to collisions of 128-bit hashes).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from statline.session import stored

GRAM_WORDS = 10


def _stir(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every `length` consecutive elements, joined from hashes of 1, 2, 4, ... elements."""
    join = lambda left, right, gap: _stir(left[: len(right) - gap] * np.uint64(0x9E3779B97F4A7C15) + right[gap:])
    powers, size, out, covered = hashes, 1, None, 0
    while True:
        if length & size:
            out = powers if out is None else join(out, powers, covered)
            covered += size
        if 2 * size > length:
            return out
        powers, size = join(powers, powers, size), 2 * size


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` consecutive values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def window_hashes(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, hash) of every window of a text with at least `window` words."""
    own = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    gram = min(GRAM_WORDS, window)
    return sliding_least(sequence_hashes(own, gram), window - gram + 1), sequence_hashes(own, window)


def window_runs(words: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """(anchor, hash of the run, first window, number of windows) of each run of windows with one anchor."""
    anchors, hashes = window_hashes(words, window)
    starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    sizes = np.diff(np.r_[starts, len(anchors)])
    most = max(1, window - GRAM_WORDS + 1)
    if sizes.max() > most:  # a text that repeats itself; the first and last window must cover a run
        pieces = -(-sizes // most)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + nth * most
        sizes = np.diff(np.r_[starts, len(anchors)])
    both = _stir(hashes[starts] * np.uint64(0x9E3779B97F4A7C15) + hashes[starts + sizes - 1]) + sizes.astype(np.uint64)
    return anchors[starts].view(np.int64), both.view(np.int64), starts, sizes


def _long_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, version, text as bytes); the version keeps texts apart that share an id."""
    text = F.col("text").cast("binary").alias("text")
    return docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("version"), text)


def _run_schema(docs: DataFrame) -> str:
    kind = docs.schema["doc_id"].dataType.simpleString()
    return f"anchor long, run long, doc_id {kind}, version long, first int, n int"


def _runs(docs: DataFrame, window: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = [], []
            for row, text in enumerate(batch["text"]):
                words = text.as_py().split()
                if len(words) >= window:
                    found.append(window_runs(words, window))
                    rows.append(np.full(len(found[-1][0]), row))
            if found:
                row = pa.array(np.concatenate(rows))
                anchor, run, first, n = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_pydict({
                    "anchor": anchor, "run": run, "doc_id": batch["doc_id"].take(row), "version": batch["version"].take(row),
                    "first": first.astype(np.int32), "n": n.astype(np.int32),
                })

    return _long_texts(docs).mapInArrow(find, _run_schema(docs))


def _single_windows(docs: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """(anchor, hash, doc_id, version, first, n = 1) of every window in the given runs."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (text, spans) in enumerate(zip(batch["text"], batch["spans"])):
                anchors, hashes = window_hashes(text.as_py().split(), window)
                first, n = np.divmod(spans.values.to_numpy(), window + 1)
                at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                one = pa.array(np.full(len(at), row))
                yield pa.RecordBatch.from_pydict({
                    "anchor": anchors[at].view(np.int64), "run": hashes[at].view(np.int64),
                    "doc_id": batch["doc_id"].take(one), "version": batch["version"].take(one),
                    "first": at.astype(np.int32), "n": np.ones(len(at), np.int32),
                })

    wanted = runs.distinct().groupBy("doc_id", "version").agg(_spans(window))
    return _long_texts(docs).join(wanted, ["doc_id", "version"]).mapInArrow(find, _run_schema(docs))


def _spans(window: int):
    """All (first, n) of a group as single numbers."""
    return F.collect_list(F.col("first").cast("long") * (window + 1) + F.col("n")).alias("spans")


def repeated_runs(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, version, first, n): runs of windows that a document with a smaller id has too.

    Smallest and largest values of an anchor tell whether two documents share
    it and whether its runs are equal, so a passage that very many documents
    share is one row from each task before it moves.
    """
    runs = stored(_runs(docs, window), "window-runs")
    shared = stored(
        runs.groupBy("anchor")
        .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), (F.min("run") == F.max("run")).alias("equal"))
        .filter("owner < last")
        .select("anchor", "owner", "equal"),
        "shared-anchors",
    )
    met = stored(runs.join(shared, "anchor").filter("NOT equal OR doc_id > owner"), "shared-runs")
    columns = ["doc_id", "version", "first", "n"]
    differing = met.filter("NOT equal").drop("owner")
    owners = stored(differing.groupBy("anchor", "run").agg(F.min("doc_id").alias("owner")), "run-owners")
    owned = differing.join(owners, ["anchor", "run"])
    # The first document with a run stands for all others with it.
    windows = stored(_single_windows(docs, owned.filter("doc_id = owner").select(*columns), window), "single-windows")
    holders = windows.groupBy("anchor", "run").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
    holders = stored(holders.filter("owner < last").drop("last"), "window-owners")
    return (
        met.filter("equal").select(*columns)
        .union(owned.filter("doc_id > owner").select(*columns))
        .union(windows.join(holders, ["anchor", "run"]).filter("doc_id > owner").select(*columns))
    )


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, text, n_words, n_removed): every row's text without repeated passages.

    A word goes if it lies in a window that also starts in a document with a
    smaller id.  Words are cut at ASCII white space and compared unchanged;
    those left are joined by one space.  A null text has no words.  Rows
    without an id lose nothing and take nothing; rows that repeat an id do not take
    from each other.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, spans in zip(batch["text"], batch["spans"]):
                words = (text.as_py() or b"").split()
                n_words.append(len(words))
                if spans.is_valid:
                    first, n = np.divmod(spans.values.to_numpy(), window + 1)
                    depth = np.bincount(first, minlength=len(words) + 1) - np.bincount(
                        first + n + window - 1, minlength=len(words) + 1
                    )
                    words = list(compress(words, np.cumsum(depth)[:-1] == 0))
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "text": pa.array(kept, pa.binary()),
                "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
            })

    spans = repeated_runs(docs, window).groupBy("doc_id", "version").agg(_spans(window))
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), F.col("text").cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    left = texts.join(spans, ["doc_id", "version"], "left").select("doc_id", "text", "spans")
    return left.mapInArrow(cut, f"doc_id {kind}, text binary, n_words long, n_removed long").withColumn(
        "text", F.col("text").cast("string")
    )
