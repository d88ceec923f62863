"""Near-duplicate texts by SimHash fingerprints of 64 bits.

Fingerprints that differ in few bits are found through anchor points: the
words of a covering code, of which every fingerprint has one within the
code's radius.  Each fingerprint goes to all anchors near enough, and is
compared only with those that meet it there.

Of two fingerprints at most t bits apart, one half of 32 bits differs in at
most t/2 bits, so the halves have anchors of their own: the 2^26 words of
the perfect Hamming code of 31 bits, whose radius is 1.  A point midway
between the two halves is at most t/4 bits (rounded up) from both, and its
anchor one bit more, so both meet there.  At 4 bits that is every anchor
within 2 bits: about 16 for each half, instead of the 156 within radius plus
threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from statline.llm.components import connected_components
from statline.llm.text import free_name, whole_groups
from statline.session import stored

SEED = 42
#: Bit i of byte value v.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
CODE_BITS = 31


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bits that more than half of the shingles' hashes have; 0 without words.

    Words are lower-cased (A-Z) and joined by one space; a text shorter than
    a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n).view(np.uint8).reshape(n, 8)
    ones = np.concatenate([np.bincount(hashes[:, i], minlength=256) @ BITS for i in range(8)])
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every whole text; a null text has no words."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t or b"", shingle_words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return docs.select("doc_id", of(F.col("text").cast("binary")).alias("fingerprint"))


def _syndrome(x: np.ndarray) -> np.ndarray:
    """Exclusive or of the positions (1 to 31) of the bits set; 0 for words of the code."""
    out = np.zeros(len(x), np.int64)
    for k in range(5):
        mask = sum(1 << (p - 1) for p in range(1, CODE_BITS + 1) if p >> k & 1)
        out |= (np.bitwise_count(x & np.uint64(mask)).astype(np.int64) & 1) << k
    return out


def _ways_to_anchors(reach: int) -> list[np.ndarray]:
    """By syndrome: the bits to flip for each anchor within `reach` bits."""
    ways: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for size in range(reach + 1):
        for places in combinations(range(1, CODE_BITS + 1), size):
            s = 0
            for p in places:
                s ^= p
            ways[s].append(sum(1 << (p - 1) for p in places))
    return [np.array(w, np.uint64) for w in ways]


def near_anchors(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of the fingerprint, anchor) for every anchor at which it has to be."""
    ways = _ways_to_anchors(1 + -(-(distance // 2) // 2))
    index, anchors = [], []
    for half in (0, 1):
        x = prints >> np.uint64(32 * half) & np.uint64((1 << CODE_BITS) - 1)
        syndrome = _syndrome(x)
        for s, flips in enumerate(ways):
            at = np.flatnonzero(syndrome == s)
            index.append(np.repeat(at, len(flips)))
            anchors.append(((x[at, None] ^ flips[None, :]) | np.uint64(half << CODE_BITS)).ravel())
    return np.concatenate(index), np.concatenate(anchors).view(np.int64)


def merge_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked rows the smallest label of all that they are connected with."""
    while len(i):
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, label[i], low)
        np.minimum.at(label, label[j], low)
        while not np.array_equal(up := label[label], label):
            label[:] = up
        apart = label[i] != label[j]
        i, j = i[apart], j[apart]


def group_links(group: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """For rows sorted by group: the first row of its group that each is connected with.

    Rows are compared with their 64 next ones first, all groups at once.
    That joins up the members of a dense cluster, which need no further
    comparison with each other; whoever is not in the largest cluster of its
    group is then compared with all of the group.
    """
    n = len(prints)
    label, left, step = np.arange(n), np.arange(n), 0
    while len(left) and step < 64:
        step += 1
        left = left[left + step < n]
        left = left[group[left] == group[left + step]]
        apart = left[label[left] != label[left + step]]
        near = apart[np.bitwise_count(prints[apart] ^ prints[apart + step]) <= distance]
        merge_labels(label, near, near + step)
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if n else np.zeros(0, int)
    for start, end in zip(starts, np.r_[starts[1:], n]):
        if end - start <= 64:
            continue
        own, counts = np.unique(label[start:end], return_counts=True)
        for i in start + np.flatnonzero(label[start:end] != own[counts.argmax()]):
            near = start + np.flatnonzero(np.bitwise_count(prints[start:end] ^ prints[i]) <= distance)
            near = near[label[near] != label[i]]
            merge_labels(label, np.full(len(near), i), near)
    return label


def _split_full_anchors(anchored: DataFrame, sampled: DataFrame, most: int) -> DataFrame:
    """Split anchors with more than `most` fingerprints over cells of pairs of parts.

    Every two parts of an anchor share a cell, so no comparison is lost and
    no task gets an unbounded group.  Which anchors are that full is told
    from `sampled`, one in 16 of the fingerprints; that decides the split alone.
    """
    full = sampled.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") * 16 > most)
    full = stored(full.select("anchor", F.ceil(F.col("n") * 32 / most).cast("int").alias("parts")), "full-anchors")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != part)
    cells = F.transform(others, lambda p: F.xxhash64("anchor", F.least(p, part), F.greatest(p, part)))
    groups = F.when(F.col("parts").isNull(), F.array("anchor")).otherwise(cells)
    return anchored.join(full, "anchor", "left").select(F.explode(groups).alias("anchor"), "fingerprint")


def fingerprint_links(prints: DataFrame, distance: int, most_in_group: int = 30_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most `distance` bits apart.

    Each anchor gives one link for a fingerprint at most, to the smallest
    that it is connected with there, so a group of near copies never becomes
    all its pairs.
    """

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(zero_copy_only=False)
            index, anchors = near_anchors(own.view(np.uint64), distance)
            yield pa.RecordBatch.from_pydict({"anchor": anchors, "fingerprint": own[index]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            own = table["fingerprint"].to_numpy()
            first = group_links(table["anchor"].to_numpy(), own.view(np.uint64), distance)
            linked = first != np.arange(len(own))
            yield pa.RecordBatch.from_pydict({"a": own[linked], "b": own[first[linked]]})

    schema = "anchor long, fingerprint long"
    own = prints.select("fingerprint")
    sampled = own.filter(F.pmod(F.xxhash64("fingerprint", F.lit("sample")), F.lit(16)) == 0)
    met = _split_full_anchors(own.mapInArrow(replicate, schema), sampled.mapInArrow(replicate, schema), most_in_group)
    return met.repartition("anchor").sortWithinPartitions("anchor", "fingerprint").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id): component_id is the smallest id that links reach.

    Needs doc_id and text and returns one row for every row.  Texts without
    words have fingerprint 0 and are near each other.  Rows without an id
    get their fingerprint's component, null if no row with an id is in it.
    """
    printed = stored(fingerprints(docs, shingle_words), "fingerprints")
    single = stored(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    found = connected_components(fingerprint_links(single, distance))
    root = F.coalesce(F.col("component"), F.col("fingerprint"))
    rooted = stored(
        single.join(found, single["fingerprint"] == found["node"], "left").select("fingerprint", "first_id", root.alias("root")),
        "fingerprint-roots",
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return printed.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def hex_digits(value: Column) -> Column:
    """A 64-bit value as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def one_of_each(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """One row of `docs` for each group of near duplicates: the one with the smallest id.

    Rows that share an id but not a text are documents of their own; of those
    in one group, the text with the smallest hash stays.  Rows without an id
    stay.
    """
    version, name = F.xxhash64("text"), free_name(docs, "version")
    document = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", version.alias(name)))
    found = near_duplicates(docs.select(document.alias("doc_id"), "text"), shingle_words, distance)
    counted = found.filter("doc_id IS NOT NULL").groupBy("doc_id", "component_id").agg(F.count(F.lit(1)).alias("n"))
    fewer = counted.filter("doc_id <> component_id OR n > 1").select("doc_id.*", (F.col("doc_id") == F.col("component_id")).alias("stays"))
    fewer = stored(fewer, "near-duplicates")
    marked, key = docs.withColumn(name, version), ["doc_id", name]
    # Only rows that are there more than once are grouped with their texts.
    repeated = marked.join(fewer.filter("stays"), key, "left_semi").dropDuplicates(key)
    return marked.join(fewer, key, "left_anti").unionByName(repeated).drop(name)
