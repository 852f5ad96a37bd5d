"""Tokenising, token files and packing, against the tokenizers library."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfscan.llm import bpe, library_tokens, packing, token_shards
from shelfscan.llm.batches import SLICE_BYTES
from shelfscan.settings import fresh_folder

SCHEMA = "doc_id long, text string"
ODD = ["", None, "'s", "''s", " 's", "it's we'll 'Re 're x'", "  \n a", "a \n\n  b  ", "\n", "x<|endoftext|>y", "<|", "×÷é",
       "naïve œuvre", "日本 語", "1234 5a b6", "a\tb\t\tc", "!'s", " '", "x\n'tall", "\U0001f600 ​", "x" * 3000]


def _alike() -> list[str]:
    """Two made-up words that polynomial hashes modulo a power of two can't tell apart."""
    return ["".join("ab"[(n.bit_count() + first) % 2] for n in range(1024)) for first in (0, 1)]


def _texts() -> list[str | None]:
    chance = random.Random(5)
    return ODD + ["".join(chance.choices("ab' s\n\tt19!é.<lvre  ", k=chance.randint(1, 30))) for _ in range(2000)]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(library_tokens.default_tokenizer_path())


def _expected(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [e.ids for e in tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)]


@pytest.mark.parametrize("encode", [bpe.encode, library_tokens.tokenized])
def test_ids_are_those_of_the_library(spark, tokenizer, encode):
    texts = _texts() + _alike()
    rows = encode(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    got = {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in rows}
    assert [got[n] for n in range(len(texts))] == _expected(tokenizer, texts)


@pytest.mark.parametrize("encode", [bpe.encode, library_tokens.tokenized])
def test_texts_longer_than_a_slice(spark, tokenizer, encode):
    chance = random.Random(7)
    texts = [" ".join(chance.choices(_texts()[len(ODD):], k=60_000)), "short"]
    assert len(texts[0]) > SLICE_BYTES
    rows = encode(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).orderBy("doc_id").collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == _expected(tokenizer, texts)


def test_round_trip(spark):
    texts = _texts()
    rows = bpe.decode(bpe.encode(spark.createDataFrame(list(enumerate(texts)), SCHEMA))).collect()
    assert {row.doc_id: row.text for row in rows} == {n: text or "" for n, text in enumerate(texts)}


def test_broken_characters_are_replaced(spark, tokenizer):
    ids = tokenizer.encode("\U0001f600").ids[:1]
    frame = spark.createDataFrame([(np.array(ids, "<u4").tobytes(),), (None,)], "ids binary")
    assert [row.text for row in bpe.decode(frame).collect()] == [tokenizer.decode(ids), ""]


def test_shards_hold_every_document_in_order(spark, tokenizer):
    texts = _texts()[:300]
    rows = [(7 * n - 50, text) for n, text in enumerate(texts)]
    shards = token_shards.write_token_shards(spark.createDataFrame(rows, SCHEMA), fresh_folder(spark, "test-shards"))
    got = sorted(map(tuple, token_shards.read_token_shards(shards).collect()), key=lambda row: row[1])
    start = 0
    for (doc_id, _), ids, row in zip(rows, _expected(tokenizer, texts), got, strict=True):
        assert row == (doc_id, start, np.array(ids + [token_shards.END_OF_TEXT], "<u4").tobytes())
        start += len(ids) + 1
    asked = spark.createDataFrame([(-50,), (6,), (7,), (None,), (10**12,)], "doc_id long")
    assert [row.doc_id for row in token_shards.find_documents(shards, asked).collect()] == [-50, 6]


def test_shards_with_repeated_and_missing_ids(spark):
    rows = [(1, "a"), (1, "b"), (None, "c"), (None, None), (2, "a")]
    shards = token_shards.write_token_shards(spark.createDataFrame(rows, SCHEMA), fresh_folder(spark, "test-shards"))
    got = [row.doc_id for row in token_shards.read_token_shards(shards).orderBy("start").collect()]
    assert got == [None, None, 1, 1, 2]


def _check_packing(pieces, expected: dict, capacity: int) -> int:
    for piece in pieces:
        ids = expected[piece.doc_id][piece.start:piece.start + piece.length]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == piece.ids_crc32
    assert sum(piece.length for piece in pieces) == sum(map(len, expected.values()))
    end = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == end.get(piece.sequence_id, 0)
        end[piece.sequence_id] = piece.offset + piece.length
    assert max(end.values()) <= capacity
    return len(end)


def test_packing_is_gapless_and_tight(spark, tokenizer):
    texts = _texts()
    expected = {n: ids + [0] for n, ids in enumerate(_expected(tokenizer, texts))}
    pieces = packing.pack(spark.createDataFrame(list(enumerate(texts)), SCHEMA), capacity=64).collect()
    sequences = _check_packing(pieces, expected, 64)
    assert sequences <= sum(map(len, expected.values())) / 64 + 1


def test_only_long_documents_are_cut(spark):
    pieces = packing.pack(spark.createDataFrame([(1, "a b c d e"), (2, "a b")], SCHEMA), capacity=4).collect()
    assert sorted((p.doc_id, p.piece, p.start, p.length) for p in pieces) == [(1, 0, 0, 2), (1, 1, 2, 4), (2, 0, 0, 3)]


def test_complements_fill_sequences_exactly():
    counts = np.bincount([60, 40, 50, 30, 20, 70, 10, 10, 10])
    plan = packing.plan_sequences(counts, 100)
    assert plan["sequence_id"].max() + 1 == 3


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack(empty).count() == 0
    assert bpe.decode(bpe.encode(empty)).count() == 0
    shards = token_shards.write_token_shards(empty, fresh_folder(spark, "test-shards"))
    assert token_shards.read_token_shards(shards).count() == 0


def test_figures_of_stored_documents(spark, data_root, tokenizer):
    """Counts and digests of encoded texts and of token files, by the library alone."""
    tables_dir = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").orderBy("doc_id").select("doc_id", "text").collect()
    encoded, stored, start = [], [], 0
    for doc_id, text in documents:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        whole = tokenizer.decode(ids, skip_special_tokens=False)
        encoded.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                        hashlib.sha256(whole.encode()).hexdigest()))
        ids.append(2)
        stored.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(row)[:4] for row in bpe.encoding_digests(spark, tables_dir).collect()) == encoded
    assert sorted(tuple(row)[:4] for row in token_shards.token_shard_contents(spark, tables_dir).collect()) == stored
