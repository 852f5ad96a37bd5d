"""Pack tokenised documents into sequences of fixed length.

Longer documents are cut into full pieces and one rest. Which pieces share a sequence is
decided on the histogram of piece lengths, which has at most one entry a length however
many documents there are. From the longest piece down, an index of the sums of one, two and
three lengths tells which available pieces fill the gap exactly; what has no exact complement
goes where it fits best. A plan entry stands for as many equal
sequences as the histogram allows. Pieces then take their places by their rank among the
pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.llm.library_tokens import batch_tokenizer
from shelfscan.settings import StagedTables, ship_package

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long"
OUTPUT = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
# A plan entry is found by its length and, in the lower bits, the number of a piece.
_NUMBER_BITS = 44
PLAN_COLUMNS = ["length", "first_number", "last_number", "sequence_id", "offset"]


class SumIndex:
    """Exact complements: which one, two or three available lengths add up to a sum.

    ``pairs`` and ``triples`` hold, for every sum, the longest piece of its first combination
    that may still be available. Pieces only become fewer, so an entry moves on once its
    combination is used up and never back.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts  # kept up to date by the caller
        sums = np.arange(len(counts))
        self.pairs, self.triples = np.maximum(sums - 1, 0), np.maximum(sums - 2, 0)

    def _available(self, *lengths: int) -> bool:
        return all(self.counts[n] >= lengths.count(n) for n in lengths)

    def _pair(self, total: int) -> tuple[int, ...] | None:
        longest = int(self.pairs[total])
        while 2 * longest >= total and not self._available(longest, total - longest):
            longest -= 1
        self.pairs[total] = longest
        return (longest, total - longest) if 2 * longest >= total else None

    def _triple(self, total: int) -> tuple[int, ...] | None:
        longest, found = int(self.triples[total]), None
        while 3 * longest >= total and not found:
            if self.counts[longest]:
                rest = total - longest
                second = np.arange(min(longest, rest - 1), (rest - 1) // 2, -1)
                both = second[(self.counts[second] > 0) & (self.counts[rest - second] > 0)]
                found = next(((longest, int(n), rest - int(n)) for n in both
                              if self._available(longest, int(n), rest - int(n))), None)
            longest -= not found
        self.triples[total] = longest
        return found

    def complement(self, gap: int) -> tuple[int, ...] | None:
        """Available lengths that fill ``gap`` exactly, or None."""
        if self.counts[gap]:
            return (gap,)
        return (self._pair(gap) or self._triple(gap)) if gap > 1 else None


def _best_fit(counts: np.ndarray, gap: int) -> tuple[int, ...]:
    """Available lengths that fill ``gap`` as well as single best fits do."""
    left, used = counts.copy(), []
    while gap and left[:gap + 1].any():
        longest = int(np.flatnonzero(left[:gap + 1])[-1])
        used.append(longest)
        left[longest] -= 1
        gap -= longest
    return tuple(used)


def plan_sequences(counts: np.ndarray, capacity: int) -> pd.DataFrame:
    """Place ``counts[n]`` pieces of each length n into sequences of ``capacity``.

    Each row places the pieces of one length numbered from first_number to last_number, one
    a sequence, from sequence_id on, all at the same offset.
    """
    counts = np.append(counts, np.zeros(capacity + 1 - len(counts), np.int64)).astype(np.int64)
    taken = np.zeros(capacity + 1, np.int64)
    rows, next_sequence = [], 0
    sums = SumIndex(counts)
    length = capacity
    while length:
        if not counts[length]:
            length -= 1
            continue
        counts[length] -= 1
        gap = capacity - length
        others = (sums.complement(gap) or _best_fit(counts, gap)) if gap else ()
        counts[length] += 1
        used = (length, *others)
        times = int(min(counts[n] // used.count(n) for n in used))
        offset = 0
        for n in used:
            rows.append((n, int(taken[n]), int(taken[n]) + times - 1, next_sequence, offset))
            taken[n] += times
            counts[n] -= times
            offset += n
        next_sequence += times
    return pd.DataFrame(rows, columns=PLAN_COLUMNS)


def _cut(documents: DataFrame, tokenizer_path: str | None, capacity: int, end_id: int) -> DataFrame:
    """A row a piece, numbered among the pieces of the same length in the same task."""
    ship_package(documents.sparkSession)
    tokenize = batch_tokenizer(tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in tokenize(batches):
            rows = []
            for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                ids = np.append(np.frombuffer(value.as_buffer(), "<u4"), np.uint32(end_id)).astype("<u4")
                start, piece = 0, 0
                end = len(ids) % capacity or capacity
                while start < len(ids):
                    length = end - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:end]), task, seen[length]))
                    seen[length] += 1
                    start, end, piece = end, end + capacity, piece + 1
            columns = list(zip(*rows)) or [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if n in (1, 5) else pa.int64()) for n, c in enumerate(columns)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"])

    return documents.mapInArrow(cut, _PIECES)


def pack(documents: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_TOKENS,
         end_id: int = END_OF_TEXT) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Each text (null:
    empty) is tokenised and ends with ``end_id``. Only documents over ``capacity`` tokens are
    cut; their first piece may be shorter. Returns a row a piece: doc_id, piece, start (the
    document's tokens before it), length, ids_crc32, sequence_id and offset in the sequence.
    Rows that repeat a doc_id, or have none, are packed like any others.
    """
    tables = StagedTables(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    pieces = tables.stage(_cut(texts, tokenizer_path, capacity, end_id), "pieces")
    # At most one row a task and length.
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    before = tables.stage(before, "piece-numbers")
    numbered = pieces.join(before, ["length", "task"]).withColumn("number", F.col("number") + F.col("before"))

    histogram = per_task.groupBy("length").agg(F.sum("pieces").alias("n")).toPandas()  # a row a length
    counts = np.zeros(capacity + 1, np.int64)
    counts[histogram["length"].to_numpy(int)] = histogram["n"].to_numpy(np.int64)
    plan = plan_sequences(counts, capacity).sort_values(["length", "first_number"])
    lengths, first, sequence, offset = (
        plan[name].to_numpy(np.int64) for name in ("length", "first_number", "sequence_id", "offset"))
    plan_keys = (lengths << _NUMBER_BITS) + first

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            number = batch["number"].to_numpy(np.int64)
            keys = (batch["length"].to_numpy(np.int64) << _NUMBER_BITS) + number
            entry = np.searchsorted(plan_keys, keys, side="right") - 1
            yield batch.assign(sequence_id=sequence[entry] + number - first[entry], offset=offset[entry])[OUTPUT]

    return numbered.select(*OUTPUT[:5], "number").mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pack`` the stored documents."""
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"))
