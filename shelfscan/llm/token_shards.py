"""Token ids of a corpus as binary shard files with keyed access.

Documents are range-partitioned by doc_id, so that shards and the documents in them are in
ascending order. A shard file holds, one after the other:

    ids       all token ids, little-endian, 2 bytes each if the ids fit, else 4
    starts    int64 a document and one more: where its ids start, counted in ids
    doc_ids   int64 a document, 0 if it has none
    slots     for each slot of the minimal perfect hash over the doc_ids: uint32
              fingerprint of the key, uint32 number of the document in the shard
    bits      the levels of the perfect hash, packed, and int64 bits of each level
    footer    int64: bytes an id, documents, documents without a doc_id, slots, levels

The files of one corpus are listed by a table with one row a shard; a file that a failed or
repeated task attempt left is not listed. Shards lie in any folder that pyarrow can open
from every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.llm.batches import expand_ranges
from shelfscan.llm.library_tokens import tokenized
from shelfscan.llm.perfect_hash import PerfectHash, fingerprints
from shelfscan.llm.words import id_bytes
from shelfscan.settings import fresh_folder, ship_package, stage

END_OF_TEXT = 2
MANIFEST = "shard int, file string, first_id long, last_id long, n_documents long, n_tokens long"
_FOOTER = 5
# Ids read from a shard at once.
_READ_IDS = 1 << 20


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _write_shard(path: str, batches: Iterator[pa.RecordBatch], end_id: int, width: int) -> tuple:
    system, name = open_path(path)
    system.create_dir(name.rsplit("/", 1)[0])
    doc_ids, unnamed, sizes = [], 0, []
    with system.open_output_stream(name) as out:
        for batch in batches:
            for ids in batch.column("ids"):
                own = np.frombuffer(ids.as_buffer(), "<u4")
                if len(own) and width == 2 and own.max() >= 1 << 16:
                    raise ValueError("an id needs more than 2 bytes: name the vocabulary's size")
                out.write(np.append(own, end_id).astype(f"<u{width}").tobytes())
                sizes.append(len(own) + 1)
            unnamed += batch.column("doc_id").null_count
            doc_ids.append(batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False))
        ids = np.concatenate([*doc_ids, np.zeros(0, np.int64)]).astype("<i8")
        starts = np.concatenate([[0], np.cumsum(sizes)]).astype("<i8")
        keys, rows = np.unique(ids[unnamed:].view(np.uint64), return_index=True)
        index = PerfectHash.build(keys)
        slots = np.zeros((len(keys), 2), "<u4")
        slots[index.slots(keys)] = np.stack([fingerprints(keys), rows + unnamed], axis=1)
        footer = np.array([width, len(ids), unnamed, len(keys), len(index.sizes)], "<i8")
        for part in (starts, ids, slots, np.packbits(index.bits), index.sizes.astype("<i8"), footer):
            out.write(part.tobytes())
    named = ids[unnamed:]
    return (name, int(named[0]) if len(named) else None, int(named[-1]) if len(named) else None,
            len(ids), int(starts[-1]))


@dataclass
class Shard:
    """An open shard file."""

    source: pa.NativeFile
    width: int
    unnamed: int
    starts: np.ndarray
    doc_ids: np.ndarray
    slots: np.ndarray
    index: PerfectHash

    @classmethod
    def open(cls, path: str) -> Shard:
        system, name = open_path(path)
        source = system.open_input_file(name)
        end = source.size()

        def before(dtype: str, count: int) -> np.ndarray:
            """The last ``count`` values that have not been read yet."""
            nonlocal end
            size = count * np.dtype(dtype).itemsize
            end -= size
            return np.frombuffer(source.read_at(size, end), dtype)

        width, rows, unnamed, slots, levels = map(int, before("<i8", _FOOTER))
        sizes = before("<i8", levels)
        n_bits = int(sizes.sum())
        bits = np.unpackbits(before("u1", (n_bits + 7) // 8), count=n_bits)
        slot_table = before("<u4", 2 * slots).reshape(-1, 2)
        doc_ids = before("<i8", rows)
        starts = before("<i8", rows + 1)
        return cls(source, width, unnamed, starts, doc_ids, slot_table, PerfectHash(sizes, bits))

    def find(self, doc_ids: np.ndarray) -> np.ndarray:
        """The number of each document in the shard, or -1; the first one if an id repeats."""
        keys = doc_ids.astype(np.int64).view(np.uint64)
        slots = self.index.slots(keys)
        known = slots >= 0
        known[known] = self.slots[slots[known], 0] == fingerprints(keys[known])
        rows = np.full(len(keys), -1, np.int64)
        rows[known] = self.slots[slots[known], 1]
        return rows

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids of the documents numbered ``first`` to ``last`` - 1."""
        start, end = int(self.starts[first]), int(self.starts[last])
        return np.frombuffer(self.source.read_at((end - start) * self.width, start * self.width), f"<u{self.width}")


def write_token_shards(documents: DataFrame, folder: str, tokenizer_path: str | None = None,
                       end_id: int = END_OF_TEXT, vocabulary_size: int = 1 << 16) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text), add ``end_id`` to each, and write shard files.

    Returns the table of shards: number, file, first and last doc_id, documents and ids.
    A null text gives only the end id. Documents without a doc_id come first and cannot be
    found by key. An empty table gives no shards.
    """
    spark = documents.sparkSession
    ship_package(spark)
    width = 2 if vocabulary_size <= 1 << 16 else 4
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (documents.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        task = TaskContext.get()

        def all_batches() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        path = f"{folder}/shard-{task.partitionId():06d}-{task.taskAttemptId()}.ids"
        _, *numbers = _write_shard(path, all_batches(), end_id, width)
        yield pa.RecordBatch.from_pylist(
            [dict(zip(["shard", "file", "first_id", "last_id", "n_documents", "n_tokens"],
                      [task.partitionId(), path, *numbers]))],
            pa.schema([("shard", pa.int32()), ("file", pa.string()), ("first_id", pa.int64()),
                       ("last_id", pa.int64()), ("n_documents", pa.int64()), ("n_tokens", pa.int64())]))

    return stage(tokenized(ordered, tokenizer_path).mapInArrow(write, MANIFEST), "shards")


def read_token_shards(shards: DataFrame) -> DataFrame:
    """Every document of the shards: doc_id, start (ids of all documents before it), ids.

    Each document is looked up through the shard's index; ``ids`` is binary, little-endian
    unsigned 32-bit integers. Documents that repeat a doc_id, or have none, are read by
    their place.
    """
    ship_package(shards.sparkSession)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row a shard
    placed = shards.select("file", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard.open(row["file"])
                rows = len(shard.doc_ids)
                place = np.arange(rows)
                # The first document of each id is where the index says; the others have no key.
                ids, at = np.unique(shard.doc_ids[shard.unnamed:], return_index=True)
                place[shard.unnamed + at] = shard.find(ids)
                if (place < 0).any() or not np.array_equal(shard.doc_ids[place], shard.doc_ids):
                    raise ValueError(f"{row['file']}: the index does not match the documents")
                starts, sizes = shard.starts[place], np.diff(shard.starts)[place]
                first = 0
                while first < rows:
                    last = int(np.searchsorted(shard.starts, shard.starts[first] + _READ_IDS, side="right")) - 1
                    last = min(max(last, first + 1), rows)
                    missing = np.arange(first, last) < shard.unnamed
                    own = starts[first:last]
                    block = shard.ids(int(place[first:last].min()), int(place[first:last].max()) + 1)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(shard.doc_ids[first:last], pa.int64(), mask=missing),
                        pa.array(own + row["start"], pa.int64()),
                        id_bytes(block[expand_ranges(own - own.min(), sizes[first:last])], sizes[first:last])],
                        ["doc_id", "start", "ids"])
                    first = last

    return (placed.repartition(int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions")))
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def find_documents(shards: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """doc_id and ids of the asked documents, each read by one look-up in one shard.

    ``doc_ids`` has a column doc_id. Unknown and null ids give no row. The shard table is
    sent to every task (a row a shard).
    """
    ship_package(shards.sparkSession)
    listed = shards.filter("first_id IS NOT NULL").orderBy("shard").toPandas()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = np.sort(batch["doc_id"].dropna().to_numpy(np.int64))
            place = np.searchsorted(listed["last_id"].to_numpy(), keys)
            for number in np.unique(place[place < len(listed)]):
                shard = Shard.open(listed["file"].iloc[number])
                wanted = keys[place == number]
                rows = shard.find(wanted)
                known = (rows >= 0) & (shard.doc_ids[rows] == wanted)
                yield pd.DataFrame({"doc_id": wanted[known],
                                    "ids": [shard.ids(r, r + 1).astype("<u4").tobytes() for r in rows[known]]})

    return doc_ids.select(F.col("doc_id").cast("long")).mapInPandas(find, "doc_id long, ids binary")


def token_shard_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored documents as token shards, and list what the files hold."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    shards = write_token_shards(documents, fresh_folder(spark, "token-shards"))
    return read_token_shards(shards).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
