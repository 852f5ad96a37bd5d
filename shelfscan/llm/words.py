"""Byte-level BPE over batches: split into words with numpy, encode each new word once.

The split follows the pattern of byte-level BPE vocabularies: contractions, then runs of
letters, digits or other signs with an optional blank before them, then white space. Rows
of ASCII and Latin letters are split as byte arrays. Rows with any other character, or with
the start of a special token, go to ``encode_text`` whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfscan.llm.batches import expand_ranges, range_hashes, text_slices
from shelfscan.settings import ship_package

_SPACE, _LETTER, _DIGIT, _SIGN, _FOREIGN, _NONE = range(6)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _FOREIGN, np.uint8)
    kinds[33:127] = _SIGN
    kinds[[9, 10, 11, 12, 13, 32]] = _SPACE
    for first, last in ("AZ", "az"):
        kinds[ord(first):ord(last) + 1] = _LETTER
    kinds[ord("0"):ord("9") + 1] = _DIGIT
    kinds[0xC3:0xC6] = _LETTER  # lead bytes of U+00C0 to U+017F
    kinds[0x80:0xC0] = _LETTER  # the bytes after a lead byte
    return kinds


_KINDS = _byte_kinds()


def _plain_rows(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which rows the byte-wise split can handle."""
    odd = _KINDS[data] == _FOREIGN
    lead = data[:-1]
    odd[:-1] |= (lead == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))  # the signs U+00D7, U+00F7
    odd[:-1] |= (lead == ord("<")) & (data[1:] == ord("|"))
    plain = np.ones(len(offsets) - 1, bool)
    plain[np.searchsorted(offsets, np.flatnonzero(odd), side="right") - 1] = False
    return plain


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words start, in plain rows."""
    if not len(data):
        return np.zeros(0, np.int64)
    kind = _KINDS[data]
    filled = offsets[1:] > offsets[:-1]
    before = np.concatenate([[_NONE], kind[:-1]]).astype(np.uint8)
    before[offsets[:-1][filled]] = _NONE
    after = np.concatenate([kind[1:], [_NONE]]).astype(np.uint8)
    after[offsets[1:][filled] - 1] = _NONE
    starts = kind != before
    # The last white space before a word is a word of its own, or the word's blank.
    last_space = (kind == _SPACE) & (after != _SPACE) & (after != _NONE)
    starts |= last_space
    starts[1:] &= ~(last_space & (data == 32))[:-1]

    quotes = np.flatnonzero((data == ord("'")) & starts & (after == _LETTER))
    first = data[quotes + 1]
    second = np.where(after[quotes + 1] == _NONE, 0, data[np.minimum(quotes + 2, len(data) - 1)])
    short = np.isin(first, list(b"stmd"))
    pairs = first.astype(np.int64) * 256 + second
    long = np.isin(pairs, [a * 256 + b for a, b in (b"re", b"ve", b"ll")])
    ends = quotes + np.where(short, 2, 3)
    used = short | long
    starts[quotes[used] + 1] = False
    inside = ends[used & (after[np.minimum(ends - 1, len(data) - 1)] == _LETTER)]
    starts[inside] = True
    return np.flatnonzero(starts)


class WordEncoder:
    """Token ids of whole texts, from ids of words that are kept in a table of fixed size.

    A word that meets a taken slot replaces the older one, so memory stays bounded however
    many different words there are.
    """

    SLOT_BITS = 21
    MAX_IDS = 1 << 22

    def __init__(self, encode_word: Callable[[bytes], Sequence[int]], encode_text: Callable[[str], Sequence[int]]):
        self._encode_word, self._encode_text = encode_word, encode_text
        self._forget()

    def _forget(self) -> None:
        slots = 1 << self.SLOT_BITS
        self._keys = np.zeros(slots, np.uint64)
        self._starts = np.zeros(slots, np.int32)
        self._sizes = np.zeros(slots, np.int32)
        self._ids = np.zeros(1 << 16, np.uint32)
        self._used = 0

    def _add(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [self._encode_word(word) for word in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
        while self._used + len(flat) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._used:self._used + len(flat)] = flat
        starts = self._used + np.cumsum(sizes) - sizes
        self._used += len(flat)
        return starts, sizes

    def _words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word's ids start in the table of ids, and how many there are."""
        if self._used > self.MAX_IDS:
            self._forget()
        keys = range_hashes(data, starts, ends)
        slots = (keys >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64)
        where, sizes = self._starts[slots], self._sizes[slots]
        missing = np.flatnonzero(self._keys[slots] != keys)
        if len(missing):
            new, first, inverse = np.unique(keys[missing], return_index=True, return_inverse=True)
            at = missing[first]
            new_starts, new_sizes = self._add([data[s:e].tobytes() for s, e in zip(starts[at], ends[at])])
            where[missing], sizes[missing] = new_starts[inverse], new_sizes[inverse]
            self._keys[slots[at]], self._starts[slots[at]], self._sizes[slots[at]] = new, new_starts, new_sizes
        return where, sizes

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the rows of ``data``, and how many each row has."""
        rows = len(offsets) - 1
        plain = _plain_rows(data, offsets)
        starts = word_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        row = np.searchsorted(offsets, starts, side="right") - 1
        if not plain.all():
            keep = plain[row]
            starts, ends, row = starts[keep], ends[keep], row[keep]
        # Rows that are not plain come between, so a word ends at its row's end at the latest.
        where, sizes = self._words(data, starts, np.minimum(ends, offsets[row + 1]))
        counts = np.bincount(row, sizes, minlength=rows).astype(np.int64)
        ids = self._ids[expand_ranges(where, sizes)]
        if plain.all():
            return ids, counts
        parts, done, bounds = [], 0, np.concatenate([[0], np.cumsum(counts)])
        for r in np.flatnonzero(~plain):
            own = np.asarray(self._encode_text(data[offsets[r]:offsets[r + 1]].tobytes().decode()), np.uint32)
            parts += [ids[done:bounds[r]], own]
            done, counts[r] = bounds[r], len(own)
        return np.concatenate([*parts, ids[done:]]), counts


def id_bytes(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value a row: its ids as little-endian unsigned 32-bit integers."""
    offsets = np.concatenate([[0], np.cumsum(counts * 4)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])


def encode_batches(batches: Iterator[pa.RecordBatch], encoder: WordEncoder) -> Iterator[pa.RecordBatch]:
    """The batches with ``ids`` in place of ``text``, in smaller batches."""
    for batch in batches:
        names = [name for name in batch.schema.names if name != "text"]
        for first, data, offsets in text_slices(batch.column("text")):
            ids = id_bytes(*encoder.encode(data, offsets))
            rest = batch.select(names).slice(first, len(ids))
            yield pa.RecordBatch.from_arrays([*rest.columns, ids], [*names, "ids"])


def with_ids(documents: DataFrame, make_encoder: Callable[[], WordEncoder]) -> DataFrame:
    """Replace ``text`` by ``ids``: little-endian unsigned 32-bit token ids, as binary.

    A null text counts as empty and gives an empty value.
    """
    ship_package(documents.sparkSession)
    kept = [field for field in documents.schema.fields if field.name != "text"]
    return documents.mapInArrow(lambda batches: encode_batches(batches, make_encoder()), T.StructType([*kept, T.StructField("ids", T.BinaryType())]))
