"""The same jobs fed by Structured Streaming, for captures that keep arriving.

Every stream reads Parquet files as they land, in any order, copies and late rows
included, and keeps its progress in a checkpoint folder: a stopped stream resumes from
its checkpoint without losing or repeating rows.

* Counts (status per category, offers per day) are running aggregations over the
  deduplicated stream. Each micro-batch writes the whole result as a numbered
  snapshot, so a retried batch rewrites its own snapshot and readers see whole ones.
* Page deduplication keeps each capture counter once in state and appends to a file
  sink, whose commit log makes every row appear exactly once.
* Order-dependent jobs (offers with pagination cut-offs, the feed load with ids in
  ``feed_seq`` order) do their expensive, order-free part as rows arrive (parsing
  pages, deduplicating fed rows, landing them exactly once); the small order-dependent
  part runs over the landed rows when the table is read, so a late page or a late
  feed row still takes its place by ``capture_seq`` or ``feed_seq``.

Deduplication state holds one key per distinct page, card or feed row. No watermark
drops it, because copies may arrive arbitrarily late; for large state the RocksDB
state store is chosen when the session has not picked one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscan import schemas
from shelfscan.functions import prices
from shelfscan.functions.markup import parse_listing_page
from shelfscan.operators import feed, loading, pages, reports
from shelfscan.operators.categories import select_categories
from shelfscan.operators import cards as card_ops
from shelfscan.sinks.product_table import ProductTable, SnapshotTable
from shelfscan.sources.tables import check_files

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# Results of earlier micro-batches that a counting stream leaves for slow readers, with the
# newest one.
KEPT_COUNTS = 5


def _prefer_rocksdb(spark: SparkSession) -> None:
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``path`` (a folder or a glob).

    Files that are there at the start are refused if their columns do not match. A file that
    arrives later without a column that is never null stops the stream at its first row.
    """
    check_files(spark, path, schema)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(path)
    return rows.withColumns({
        name: F.when(F.col(name).isNull(), F.raise_error(F.lit(f"{path}: a file has no {name}"))).otherwise(F.col(name))
        for name in rows.columns if name in schemas.NEVER_NULL})


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def _snapshot_each_batch(target: SnapshotTable):
    def write(batch: DataFrame, batch_id: int) -> None:
        target.replace(batch, number=batch_id + 1)
    return write


def status_counts_stream(cards: DataFrame) -> DataFrame:
    distinct = cards.dropDuplicates(["capture_seq", "card_pos"])
    return reports.status_counts(prices.with_card_status(distinct))


def daily_offer_counts_stream(cards: DataFrame) -> DataFrame:
    distinct = cards.dropDuplicates(["capture_seq", "card_pos"])
    rated = prices.with_card_status(distinct).withColumn("day", pages.utc_day("captured_at"))
    return reports.daily_offer_counts(rated)


def run_counts_stream(counts: DataFrame, target_root: str, checkpoint: str,
                      schema: T.StructType, available_now: bool = True) -> SnapshotTable:
    """Keep ``counts`` (a streaming aggregation) as a snapshot table at ``target_root``."""
    _prefer_rocksdb(counts.sparkSession)
    target = SnapshotTable(counts.sparkSession, target_root, schema, keep=KEPT_COUNTS)
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_snapshot_each_batch(target)))
    _run(writer, available_now)
    return target


STATUS_COUNTS = T.StructType([
    T.StructField("category", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("cards", T.LongType())])
DAILY_OFFERS = T.StructType([
    T.StructField("category", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("offers", T.LongType())])


def dedupe_pages_stream(listing_pages: DataFrame, target: str, checkpoint: str,
                        available_now: bool = True):
    """Append each capture counter's page once to the Parquet folder ``target``."""
    _prefer_rocksdb(listing_pages.sparkSession)
    writer = (listing_pages.dropDuplicates(["capture_seq"]).writeStream.format("parquet")
              .option("path", target).option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


def land_parsed_pages(listing_pages: DataFrame, categories: DataFrame, target: str,
                      checkpoint: str, available_now: bool = True):
    """Parse each arriving page of a listed category once and land it, exactly once.

    Pages are matched to the listed categories before parsing (a join with the
    static category table), and repeated captures are dropped by capture counter.
    """
    _prefer_rocksdb(listing_pages.sparkSession)
    listed = select_categories(listing_pages.select("category", "capture_seq", "html"), categories)
    # Parsed before copies are dropped, so that no markup is shuffled.
    parsed = (listed.select("category_ord", "category", "capture_seq",
                            parse_listing_page(F.col("html")).alias("_page"))
              .select("category_ord", "category", "capture_seq", "_page.cards", "_page.next_class")
              .dropDuplicates(["capture_seq"]))
    writer = (parsed.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


LANDED_PAGE = T.StructType([
    T.StructField("category_ord", T.IntegerType()), T.StructField("category", T.StringType()),
    T.StructField("capture_seq", T.LongType()), T.StructField("cards", T.ArrayType(schemas.CARD)),
    T.StructField("next_class", T.StringType())])


def offers_of_landed_pages(spark: SparkSession, landed: str) -> DataFrame:
    """Offers of the landed pages, with pagination cut-offs by capture counter."""
    parsed = spark.read.schema(LANDED_PAGE).parquet(landed)
    return card_ops.offers(pages.kept_page_cards(pages.pagination_cutoff(parsed)))


def land_feed(offer_feed: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Land each fed row once (copies dropped by ``feed_seq``), exactly once."""
    _prefer_rocksdb(offer_feed.sparkSession)
    rows = offer_feed.select(*feed.FEED_COLUMNS).dropDuplicates(["feed_seq"])
    writer = (rows.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


LANDED_FEED = T.StructType([f for f in schemas.OFFER_FEED.fields if f.name in feed.FEED_COLUMNS])


def load_landed_feed(spark: SparkSession, landed: str, table_root: str) -> ProductTable:
    """Load the landed feed rows into the product table, ids in ``feed_seq`` order."""
    plan = feed.plan_feed_load(spark.read.schema(LANDED_FEED).parquet(landed))
    table = ProductTable(spark, table_root)
    table.replace(loading.product_rows(plan.kept))
    return table
