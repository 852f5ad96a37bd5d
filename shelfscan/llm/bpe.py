"""A byte-level BPE encoder and decoder of its own, in time linear in the text.

An Aho-Corasick automaton finds every vocabulary token in a word. The encoder takes the
longest token at each place, as long as merging would keep the boundary to the token before
it, and otherwise a shorter one; a place from which no token leads on is never tried again.
Whether two tokens can stand side by side follows from the merge rules alone and is kept in
a table. The decoder copies each token's bytes from one array by its offset.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscan.llm.batches import expand_ranges
from shelfscan.llm.library_tokens import byte_characters, read_definition
from shelfscan.llm.words import WordEncoder, with_ids

# How byte-level BPE vocabularies split a text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_NEVER = float("inf")
_PAIR_TABLE_LIMIT = 1 << 18

# Rows decoded at once.
_DECODED_ROWS = 500


class Vocabulary:
    """Tokens, merge rules and added tokens of a byte-level BPE tokenizer file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        byte_of = {character: byte for byte, character in byte_characters().items()}
        self.added = {entry["content"]: entry["id"] for entry in parsed["added_tokens"]}
        self.token_bytes = {number: bytes(byte_of[c] for c in token) for token, number in model["vocab"].items()
                            if token not in self.added}
        self.token_bytes |= {number: content.encode() for content, number in self.added.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        number = model["vocab"]
        self.rank = {(number[a], number[b]): rank for rank, (a, b) in enumerate(merges)}
        self.halves = {number[a + b]: (number[a], number[b]) for a, b in merges}


class BacktrackingEncoder:
    """Token ids of single words."""

    def __init__(self, vocabulary: Vocabulary):
        self._rank, self._halves = vocabulary.rank, vocabulary.halves
        self._automaton = ahocorasick.Automaton()
        added = set(vocabulary.added.values())
        self._sizes = {}
        for number, content in vocabulary.token_bytes.items():
            if number not in added:
                self._automaton.add_word(content.decode("latin-1"), (len(content), number))
                self._sizes[number] = len(content)
        self._automaton.make_automaton()
        self._fits: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one side of ``token`` while it is being merged, with the
        rank of the merge that ends each of them."""
        edge: list[tuple[int, float]] = [(token, _NEVER)]
        while token in self._halves:
            halves = self._halves[token]
            token = halves[side]
            edge.append((token, self._rank[halves]))
        return edge

    def fits(self, left: int, right: int) -> bool:
        """Whether merging leaves the boundary between the two tokens.

        It does unless some merge joins a token at the right side of ``left`` with one at the
        left side of ``right`` while both are there. Equal merges run from left to right.
        """
        pair = left, right
        if pair not in self._fits:
            if len(self._fits) >= _PAIR_TABLE_LIMIT:
                self._fits.clear()
            ends = self._edge(right, 0)
            self._fits[pair] = not any(
                rank < end_a and rank <= end_b
                for a, end_a in self._edge(left, 1) for b, end_b in ends
                if (rank := self._rank.get((a, b))) is not None)
        return self._fits[pair]

    def encode(self, word: bytes) -> list[int]:
        """The ids that merging would give for ``word``."""
        at_start: list[list[int]] = [[] for _ in range(len(word) + 1)]
        for end, (size, token) in self._automaton.iter(word.decode("latin-1")):
            at_start[end - size + 1].append(token)  # the longest comes last
        tokens: list[int] = []
        dead: set[int] = set()
        place = 0
        while place < len(word):
            options = at_start[place]
            while options:
                token = options.pop()
                end = place + self._sizes[token]
                if end not in dead and (not tokens or self.fits(tokens[-1], token)):
                    tokens.append(token)
                    place = end
                    break
            else:
                dead.add(place)
                place -= self._sizes[tokens.pop()]
        return tokens


_encoders: dict[int, WordEncoder] = {}


def _text_encoder(definition: str) -> WordEncoder:
    key = hash(definition)
    if key not in _encoders:
        vocabulary = Vocabulary(definition)
        words = BacktrackingEncoder(vocabulary)
        pattern = regex.compile(WORD_PATTERN)
        added = regex.compile("|".join(map(regex.escape, vocabulary.added)) or r"(?!)")

        def encode_text(text: str) -> list[int]:
            ids, done = [], 0
            for match in added.finditer(text):
                ids += [i for word in pattern.findall(text[done:match.start()]) for i in words.encode(word.encode())]
                ids.append(vocabulary.added[match.group()])
                done = match.end()
            return ids + [i for word in pattern.findall(text[done:]) for i in words.encode(word.encode())]

        _encoders[key] = WordEncoder(words.encode, encode_text)
    return _encoders[key]


def encode(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Replace ``text`` by ``ids`` (binary, little-endian unsigned 32-bit integers).

    The ids are those of the ``tokenizers`` library without added start or end tokens. A null
    text counts as empty and gives no ids.
    """
    definition = read_definition(tokenizer_path)
    return with_ids(documents, lambda: _text_encoder(definition))


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``text`` to a table with ``ids`` as ``encode`` writes them.

    Bytes that are no valid UTF-8 become replacement characters. Null ids give an empty text.
    """
    token_bytes = Vocabulary(read_definition(tokenizer_path)).token_bytes
    sizes = np.zeros(max(token_bytes) + 1, np.int64)
    for number, content in token_bytes.items():
        sizes[number] = len(content)
    starts = np.cumsum(sizes) - sizes
    table = np.frombuffer(b"".join(token_bytes[n] for n in sorted(token_bytes)), np.uint8)

    def add_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), _DECODED_ROWS):
                batch = whole.slice(first, _DECODED_ROWS)
                texts = []
                for value in batch.column("ids"):
                    ids = np.frombuffer(value.as_buffer() or b"", "<u4")
                    texts.append(table[expand_ranges(starts[ids], sizes[ids])].tobytes().decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                                 [*batch.schema.names, "text"])

    return encoded.mapInArrow(add_text, T.StructType([*encoded.schema.fields, T.StructField("text", T.StringType())]))


def encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode the stored documents; the ids' number and digest, and the text's."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return decode(encode(documents)).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
