from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from statline.llm import queries, token_files


@pytest.fixture(scope="module")
def definition() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def test_sample_against_one_encoding_after_the_other(spark, data_root, sample, definition):
    tokenizer, want, start = Tokenizer.from_file(definition), {}, 0
    for doc_id, text, *_ in sample:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want[doc_id] = (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
    df = queries.stored_token_ids(spark, f"{data_root}/sf0.01")
    assert df.count() == len(want)
    assert {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in df.collect()} == want


def test_pieces_encode_like_whole_texts(definition):
    with open(definition, encoding="utf-8") as file:
        text = file.read()
    encoder, tokenizer, draw = token_files.Encoder(text, most_pieces=50), Tokenizer.from_str(text), random.Random(5)
    parts = ["a", "B", "the", "'s", "é", "日", "7", "!", "?!", "<|endoftext|>", " ", "  ", "\n", "\r\n", "\t", "\xa0", " ", "​", "\x1c", "\x1f", "\x85", "\x00", "😀"]
    assert encoder.by_piece
    for _ in range(3000):
        said = "".join(draw.choices(parts, k=draw.randint(0, 12)))
        assert np.frombuffer(encoder.encode(said), encoder.kind).tolist() == tokenizer.encode(said, add_special_tokens=False).ids, repr(said)


def test_other_tokenizers_get_whole_texts():
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    assert not encoder.by_piece
    assert np.frombuffer(encoder.encode("A  b"), encoder.kind).tolist() == encoder.tokenizer.encode("A  b", add_special_tokens=False).ids


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 30_000])
def test_hash_numbers_every_key_once(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 2**64, n, np.uint64))
    numbered = token_files.PerfectHash.build(keys)
    assert sorted(numbered.numbers(keys)) == list(range(len(keys)))
    assert len(numbered.bits) <= 1 + len(keys)
    with pytest.raises(ValueError, match="same hash"):
        token_files.PerfectHash.build(np.zeros(2, np.uint64))


def test_round_trip_by_key(spark, table, definition, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "KEYS_IN_PART", 20)
    rows = [(i, f"text {i} " * (i % 9)) for i in range(100)] + [(7, "twice"), (7, "twice"), (None, "no id"), (None, None), (200, ""), (201, "word " * 300_000)]
    folder = f"{tmp_path}/ids"
    token_files.write_token_files(table(rows).repartition(4), definition, 2, folder)
    asked = spark.createDataFrame([(i, c) for i in [*range(100), None, 200, 201, 999] for c in range(4)], "doc_id long, copy int")
    found = token_files.read_documents(spark, folder, asked, ahead=100).orderBy("start").collect()
    tokenizer, reader = Tokenizer.from_file(definition), token_files.TokenReader(folder)
    texts, start = [], 0
    for r in found:
        ids = np.frombuffer(r["ids"], "<u4")
        assert r["start"] == start and ids[-1] == 2 and reader.read(r["doc_id"], r["copy"]).tolist() == ids.tolist()
        texts.append((r["doc_id"], tokenizer.decode(ids[:-1].tolist())))
        start += len(ids)
    assert sorted(texts, key=str) == sorted(((i, t or "") for i, t in rows), key=str)
    assert [i for i, _ in texts] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert reader.read(999) is None and reader.read(7, 3) is None


def test_nothing_to_store(spark, table, definition, tmp_path):
    folder = f"{tmp_path}/none"
    token_files.write_token_files(table([]), definition, 2, folder)
    assert token_files.read_documents(spark, folder, table([(1, "a")])).collect() == []
    assert token_files.TokenReader(folder).read(1) is None
