"""Exact copies of documents, found by a two-pass Bloom filter before anything shuffles.

Texts are equal when they are identical without white space. The first pass hashes every
text and finds the positions that two or more rows fall on; a Bloom filter keeps them. The
second pass looks every row up: a row with a position outside the filter cannot have a copy
and passes straight through; only the others are grouped by their hash. Everything is built
from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.settings import StagedTables

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Positions for each row in the first pass. They are only counted, never stored as bits, so
# there can be many, and few rows meet by chance.
POSITIONS_PER_ROW = 1024

# The filter takes 16 bits for each position that rows share, rounded up to a power of two, so
# it grows with the repeated texts and not with the table. It is broadcast, so it never grows
# past 2^30 bits (128 MB): beyond some 30 million repeated texts more unique rows are grouped
# for nothing, and the result stays the same.
BITS_PER_SHARED_POSITION = 16
MAX_FILTER_BITS = 1 << 30

EXACT_COPIES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER same AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER same AS kept,
       text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id)
"""


def _digested(documents: DataFrame) -> DataFrame:
    """Each row whole, with the hash of its text and its rank among copies."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(
        F.struct("*").alias("row"),
        F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)).alias("digest"),
        # Longest text first, then the smallest doc_id; a missing doc_id comes last.
        F.struct((-F.length(text)).alias("n"), F.col("doc_id").isNull().alias("unnamed"),
                 F.col("doc_id").alias("doc_id")).alias("rank"))


def _positions(rows: int) -> list[Column]:
    space = _power_of_two(POSITIONS_PER_ROW * rows)
    return [F.pmod(F.xxhash64("digest", F.lit(seed)), F.lit(space)) for seed in (1, 2)]


def _power_of_two(least: int) -> int:
    return 1 << max(15, (least - 1).bit_length())


def _shared_positions(digests: DataFrame, rows: int) -> DataFrame:
    """The positions that two or more rows fall on."""
    return (digests.select(F.explode(F.array(*_positions(rows))).alias("position"))
            .groupBy("position").count().filter("count > 1").select("position"))


def _repeat_filter(shared: DataFrame, bits: int) -> DataFrame:
    """Bitmaps of the shared positions, folded to ``bits``; one row per 32,768 bits."""
    place = F.pmod("position", F.lit(bits)) + 1
    return (shared.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap")))


def _look_up(rows: DataFrame, digests: DataFrame, tables: StagedTables) -> DataFrame:
    """Add ``possible`` to ``rows``: false only for those that are the only one with their digest.

    ``digests`` is a staged table with the digest of every row.
    """
    n_rows = digests.count()
    shared = tables.stage(_shared_positions(digests, n_rows), "shared-positions")
    bits = min(MAX_FILTER_BITS, _power_of_two(BITS_PER_SHARED_POSITION * shared.count()))
    repeats = tables.stage(_repeat_filter(shared, bits), "repeat-filter")
    tables.free(shared)
    possible = F.lit(True)
    for number, position in enumerate(_positions(n_rows)):
        place = F.pmod(position, F.lit(bits)) + 1
        bucket, bitmap = f"bucket_{number}", f"bitmap_{number}"
        part = repeats.select(F.col("bucket").alias(bucket), F.col("bitmap").alias(bitmap))
        rows = (rows.withColumn(bucket, F.bitmap_bucket_number(place))
                .join(F.broadcast(part), bucket, "left"))
        bit = F.bitmap_bit_position(place)
        byte = F.conv(F.hex(F.substring(F.col(bitmap), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        possible = possible & F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return rows.select("row", "digest", "rank", possible.alias("possible"))


def exact_copies(documents: DataFrame) -> DataFrame:
    """For every document: which of its copies stays, and how many there are.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Returns doc_id,
    keep_id, group_size, kept and text_sha256 for every row. A null text counts as empty,
    and all empty texts are copies of each other. The longest original text stays, then the
    smallest doc_id. Rows that also repeat the doc_id that stays are all marked as kept. A
    row without a doc_id stays only if no copy has one. An empty table gives no rows.
    """
    tables = StagedTables(documents.sparkSession)
    digests = tables.stage(
        _digested(documents.select("doc_id", "text")).withColumn("row", F.struct("row.doc_id")), "digests")
    looked_up = tables.stage(_look_up(digests, digests, tables), "looked-up")
    tables.free(digests)
    repeated = looked_up.filter("possible")
    groups = tables.stage(
        repeated.groupBy("digest").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("group_size")),
        "copy-groups")
    doc_id, keep_id = F.col("rank.doc_id"), F.col("first.doc_id")
    text_sha256 = F.lower(F.hex("digest")).alias("text_sha256")
    passed = looked_up.filter("NOT possible").select(
        doc_id.alias("doc_id"), doc_id.alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), text_sha256)
    grouped = repeated.join(groups, "digest").select(
        doc_id.alias("doc_id"), keep_id.alias("keep_id"), "group_size",
        doc_id.eqNullSafe(keep_id).alias("kept"), text_sha256)
    return passed.union(grouped)


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """The documents without exact copies, with all their columns.

    Exactly one row of each group stays, chosen as in ``exact_copies``. Rows that cannot
    have a copy are not shuffled. Possible copies are reduced to one row per text within
    each task before they are.
    """
    tables = StagedTables(documents.sparkSession)
    digests = tables.stage(_digested(documents).select("digest"), "digests")
    looked_up = _look_up(_digested(documents), digests, tables)
    tables.free(digests)
    first = looked_up.filter("possible").groupBy("digest").agg(F.min_by("row", "rank").alias("row"))
    return looked_up.filter("NOT possible").select("row.*").union(first.select("row.*"))


def label_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``exact_copies`` of the stored documents."""
    return exact_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
