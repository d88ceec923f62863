"""Token ids in binary files, with an index that finds a document's ids by its key.

A folder holds a file of raw ids, document after document, for each range of
document ids, a table of these files, and the index.  The index is a minimal
perfect hash: it gives each of n keys a number of its own below n, without
storing the keys.  At that number stand the document's file, start and length,
and a fingerprint that tells keys which were never stored.

To build the hash, every key picks a place in a row of bits twice as long as
there are keys.  Keys alone at their place set its bit; the others try again
in a next, shorter row.  A key's number is the count of bits set before its
own.  The index has parts, each for the keys that a hash assigns to it, so
building it spreads over a cluster and a lookup costs the same at any size.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from statline.session import stored

KEYS_IN_PART = 250_000
FILES = "files"
INDEX = "index"
#: White space as Unicode defines it, which Python's own class exceeds.
BLANK = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTER = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
#: White space with a word up to its punctuation, with anything up to the next white space, or at the end.
PIECE = re.compile(rf"[{BLANK}]*+[{LETTER}]++(?=[!-/:-@\[-`{{-~])|[{BLANK}]*+[^{BLANK}]++|[{BLANK}]++")


class Encoder:
    """A tokenizer that remembers the ids of pieces of text.

    Byte-level tokenizers never join characters over the start of white
    space or the end of a word, so a text's ids are those of its pieces, cut
    there.  Most pieces repeat.  Other tokenizers get whole texts.
    """

    def __init__(self, definition: str, most_pieces: int = 400_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core already
        parts = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        split = parts["pre_tokenizer"] or {}
        # Added tokens are found before the text is split, so no piece may end inside one.
        cut = any(PIECE.fullmatch(t["content"]) is None or t["content"][0].isalnum() or t["lstrip"] or t["rstrip"] for t in parts["added_tokens"])
        self.by_piece = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not parts["normalizer"] and not parts["truncation"] and not parts["padding"] and not cut
        )
        self.kind = id_kind(self.tokenizer.get_vocab_size())
        self.known: dict[str, bytes] = {}
        self.most_pieces = most_pieces

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.kind).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, text: str) -> bytes:
        """A text's ids, as they are stored."""
        if not self.by_piece:
            return self._ids([text])[0]
        pieces = PIECE.findall(text)
        new = list(set(pieces).difference(self.known))
        if len(self.known) + len(new) > self.most_pieces:
            self.known, new = {}, list(set(pieces))
        self.known.update(zip(new, self._ids(new)))
        return b"".join(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """One for all tasks of a Python worker, so that they share the known pieces."""
    return Encoder(definition)


def id_kind(vocabulary: int) -> np.dtype:
    """How ids are stored: little-endian, in as few bytes as the vocabulary allows."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


# ---------------------------------------------------------------- the hash

def _place(keys: np.ndarray, row: int, size: int) -> np.ndarray:
    """Each key's place in one of the rows of bits, by mixing (splitmix64) key and row."""
    x = keys + np.uint64(0x9E3779B97F4A7C15 * (row + 1) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers 0 to n - 1 for n distinct 64-bit keys."""

    def __init__(self, rows: list[int], bits: bytes) -> None:
        self.rows, self.bits = rows, bits
        self.taken = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
        self.before = np.cumsum(self.taken) - self.taken

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        if len(np.unique(keys)) < len(keys):
            raise ValueError("two keys have the same hash")
        rows, bits = [], [np.zeros(0, bool)]
        while len(keys):
            at = _place(keys, len(rows), 2 * len(keys))
            rows.append(2 * len(keys))
            bits.append(np.bincount(at, minlength=rows[-1]) == 1)
            keys = keys[~bits[-1][at]]
        return cls(rows, np.packbits(np.concatenate(bits)).tobytes())

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number.  A key that it was not built for gets -1 or that of another."""
        out, left, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for row, size in enumerate(self.rows):
            at = start + _place(keys[left], row, size)
            hit = self.taken[at]
            out[left[hit]] = self.before[at[hit]]
            left, start = left[~hit], start + size
        return out


# ---------------------------------------------------------------- writing

def key_hashes(doc_id: object, copy: int = 0) -> tuple[int, int]:
    """Two hashes of a document's key: its id, and its turn among the rows with that id."""
    key = (f"{copy}" if doc_id is None else f"{copy}/{doc_id}").encode()
    return xxh64_intdigest(key, 42), xxh64_intdigest(key, xxh64_intdigest(np.int32(1).tobytes(), 42))


def _hashed(keys: DataFrame, parts: int) -> DataFrame:
    """Add the same two hashes, a and b, and the part of the index that has the key."""
    key = F.concat_ws("/", F.col("copy").cast("string"), F.col("doc_id").cast("string")).cast("binary")
    hashed = keys.withColumns({"a": F.xxhash64(key), "b": F.xxhash64(F.lit(1), key)})
    return hashed.withColumn("part", F.pmod("b", F.lit(parts)).cast("int"))


def _write_ids(docs: DataFrame, definition: str, end_id: int, folder: str) -> DataFrame:
    """Write the files; (doc_id, copy, turn, file, at, ids): the turn-th file, and place and number of a document's ids in it."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(definition), TaskContext.get()
        end = np.array([end_id], encoder.kind).tobytes()
        # Each attempt at a task writes a file of its own, and only a finished one is listed.
        files, base = fs.FileSystem.from_uri(folder)
        name, out, at, last, copy = f"{task.partitionId():06d}-{task.taskAttemptId()}.ids", None, 0, None, 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                copy = copy + 1 if out and doc_id == last else 0
                out, last = out or files.open_output_stream(f"{base}/{name}"), doc_id
                ids = encoder.encode(text.as_py() or "") + end
                out.write(ids)
                rows.append((copy, at, len(ids) // len(end)))
                at += rows[-1][2]
            copies, places, sizes = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "copy": pa.array(copies, pa.int32()), "turn": pa.array([task.partitionId()] * len(rows), pa.int32()),
                 "file": pa.array([name] * len(rows), pa.string()), "at": pa.array(places, pa.int64()), "ids": pa.array(sizes, pa.int64())}
            )
        if out:
            out.close()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return ordered.mapInArrow(write, f"doc_id {kind}, copy int, turn int, file string, at long, ids long")


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> None:
    """Encode all documents and write their ids and the index to a new folder that all machines share.

    `docs` needs doc_id and text, `tokenizer` is the path of a definition file
    of the tokenizers library.  Documents are stored by ascending id, rows
    without an id first, each followed by `end_id`; a null text has no other
    id.  Rows that share an id are told apart by `copy`, counted from 0 in the
    order of their texts' hashes.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    files, base = fs.FileSystem.from_uri(folder)
    files.create_dir(base, recursive=True)
    written = stored(_write_ids(docs, definition, end_id, folder), "token-places")
    parts = written.count() // KEYS_IN_PART + 1
    width = id_kind(Tokenizer.from_str(definition).get_vocab_size()).itemsize
    # One row for each file is left here.
    before = Window.orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    sizes = written.groupBy("turn", "file").agg(F.sum("ids").alias("ids"))
    listed = sizes.withColumns({"start": F.coalesce(F.sum("ids").over(before), F.lit(0)), "width": F.lit(width), "parts": F.lit(parts)})
    listed.coalesce(1).write.parquet(f"{folder}/{FILES}")

    def build(group: pa.Table) -> pa.Table:
        column = lambda name: group[name].to_numpy()
        numbered = PerfectHash.build(column("a").view(np.uint64))
        order = np.argsort(numbered.numbers(column("a").view(np.uint64)))
        row = {"part": group["part"][0].as_py(), "rows": numbered.rows, "bits": numbered.bits}
        row |= {"prints": (column("b")[order] >> 32).astype("<i4").tobytes(), "turns": column("turn")[order].astype("<i4").tobytes()}
        row |= {"places": column("at")[order].astype("<i8").tobytes(), "sizes": column("ids")[order].astype("<i8").tobytes()}
        return pa.Table.from_pylist([row], schema=pa.schema([("part", pa.int32()), ("rows", pa.list_(pa.int64())), *((c, pa.binary()) for c in list(row)[2:])]))

    schema = "part int, rows array<long>, bits binary, prints binary, turns binary, places binary, sizes binary"
    keys = _hashed(written, parts).select("part", "a", "b", "turn", "at", "ids")
    keys.groupBy("part").applyInArrow(build, schema).write.parquet(f"{folder}/{INDEX}")


# ---------------------------------------------------------------- reading

def look_up(index: dict, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """(which keys are known, their file's turn, place, number of ids) from one part of the index; a, b: the keys' hashes."""
    column = lambda name, kind: np.frombuffer(index[name], kind)
    number = PerfectHash(index["rows"], index["bits"]).numbers(a.view(np.uint64))
    known = np.flatnonzero(number >= 0)
    known = known[column("prints", "<i4")[number[known]] == (b.view(np.int64)[known] >> 32).astype(np.int32)]
    return known, *(column(name, kind)[number[known]] for name, kind in (("turns", "<i4"), ("places", "<i8"), ("sizes", "<i8")))


def read_documents(spark: SparkSession, folder: str, keys: DataFrame, ahead: int = 4 << 20) -> DataFrame:
    """(doc_id, copy, start, ids) of the asked documents; `start` counts the ids of all documents before.

    `keys` has doc_id and may have copy (0 if not).  A key is answered once,
    and not at all if it was never stored.  `ids` holds unsigned 32-bit
    integers, little-endian.  Files are read in order, `ahead` bytes at once.
    """
    listed = spark.read.parquet(f"{folder}/{FILES}")
    first = listed.select("parts", "width").first()
    parts, width = first or (1, 4)
    asked = keys if "copy" in keys.columns else keys.withColumn("copy", F.lit(0))
    asked = _hashed(asked.select("doc_id", F.col("copy").cast("int").alias("copy")).distinct(), parts)
    kind = keys.schema["doc_id"].dataType.simpleString()

    def find(wanted: pa.Table, index: pa.Table) -> pa.Table:
        rows = index.to_pylist()
        known, turn, place, size = look_up(rows[0], *(wanted[c].to_numpy() for c in "ab")) if rows else [np.zeros(0, np.int64)] * 4
        found = wanted.select(["doc_id", "copy"]).take(pa.array(known))
        for name, values in (("turn", turn.astype(np.int32)), ("at", place), ("ids", size)):
            found = found.append_column(name, pa.array(values))
        return found

    index = spark.read.parquet(f"{folder}/{INDEX}").groupBy("part")
    places = asked.groupBy("part").cogroup(index).applyInArrow(find, f"doc_id {kind}, copy int, turn int, at long, ids long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder)
        name, opened, block, begins = None, None, b"", 0
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
            texts = []
            for file, at, ids in zip(*(batch[c].to_pylist() for c in ("file", "at", "ids"))):
                at, size = at * width, ids * width
                if file != name:
                    name, opened, block, begins = file, files.open_input_file(f"{base}/{file}"), b"", 0
                if not begins <= at <= at + size <= begins + len(block):
                    block, begins = opened.read_at(max(size, ahead), at), at
                texts.append(np.frombuffer(block, f"<u{width}", ids, at - begins).astype("<u4").tobytes())
            starts = pa.array(batch["first"].to_numpy() + batch["at"].to_numpy())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "copy": batch["copy"], "start": starts, "ids": pa.array(texts, pa.binary())})

    placed = places.join(listed.select("turn", "file", F.col("start").alias("first")), "turn")
    return placed.repartition("file").sortWithinPartitions("file", "at").mapInArrow(read, f"doc_id {kind}, copy int, start long, ids binary")


class TokenReader:
    """One document's ids at a time, without Spark: TokenReader(folder).read(doc_id)."""

    def __init__(self, folder: str) -> None:
        self.system, self.base = fs.FileSystem.from_uri(folder)
        rows = parquet.read_table(f"{self.base}/{FILES}", filesystem=self.system).to_pylist()
        self.files = {r["turn"]: r for r in rows}
        self.index: dict[int, dict] = {}

    def read(self, doc_id: object, copy: int = 0) -> np.ndarray | None:
        """The ids, or None for a key that was never stored."""
        if not self.files:
            return None
        a, b = (np.array([h], np.uint64) for h in key_hashes(doc_id, copy))
        one = next(iter(self.files.values()))
        part = int(b.view(np.int64)[0]) % one["parts"]
        if part not in self.index:
            found = parquet.read_table(f"{self.base}/{INDEX}", filesystem=self.system, filters=[("part", "=", part)]).to_pylist()
            self.index[part] = found[0] if found else {}
        known, turn, place, size = look_up(self.index[part], a, b) if self.index[part] else ([], 0, 0, 0)
        if not len(known):
            return None
        with self.system.open_input_file(f"{self.base}/{self.files[int(turn[0])]['file']}") as file:
            return np.frombuffer(file.read_at(int(size[0]) * one["width"], int(place[0]) * one["width"]), f"<u{one['width']}")
