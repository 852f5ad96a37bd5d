"""Arrow string batches as byte arrays, and hashes of byte ranges, for numpy steps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes handled at once; numpy steps use some ten arrays of eight bytes per text byte.
SLICE_BYTES = 1 << 19

# Texts are hashed as polynomials modulo two primes. Sums of this many bytes fit into 64 bits.
_PRIMES = [(1 << 31) - 1, (1 << 31) - 19]
_BASES = [1_103_515_259, 1_812_433_261]
_SUM_BYTES = 1 << 23
_powers: dict[tuple[int, int], np.ndarray] = {}


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole rows of about ``limit`` bytes.

    Yields the first row's number, the UTF-8 bytes of the run, and the offsets of its
    rows in them (one more than rows). A null counts as an empty text. A longer text
    makes a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer and data_buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _power_table(base: int, prime: int, length: int) -> np.ndarray:
    """``base`` to the power of 0, 1, ... modulo ``prime``."""
    table = _powers.get((base, prime))
    if table is None or len(table) < length:
        table, step = np.ones(1, np.uint64), base
        while len(table) < max(length, SLICE_BYTES + 1):
            table = np.concatenate([table, table * np.uint64(step) % np.uint64(prime)])
            step = step * step % prime
        if len(table) <= 2 * SLICE_BYTES:
            _powers[base, prime] = table
    return table[:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]``, the same wherever the bytes stand."""
    parts = []
    for base, prime in zip(_BASES, _PRIMES):
        values = data.astype(np.uint64)
        values += np.uint64(1)
        values *= _power_table(base, prime, len(data))
        if len(data) > _SUM_BYTES:
            values %= np.uint64(prime)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values, out=sums[1:])
        shift = _power_table(pow(base, -1, prime), prime, len(data) + 1)[starts]
        parts.append((sums[ends] - sums[starts]) % np.uint64(prime) * shift % np.uint64(prime))
    return mix(parts[0] << np.uint64(32) | parts[1])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``data`` with A-Z in lower case."""
    return data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes other than white space, within its row."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = (data != 32) & ((data < 9) | (data > 13))
    row_edge = np.zeros(len(data) + 1, bool)
    row_edge[offsets] = True
    starts = word & row_edge[:-1]
    starts[1:] |= word[1:] & ~word[:-1]
    ends = word & row_edge[1:]
    ends[:-1] |= word[:-1] & ~word[1:]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1
