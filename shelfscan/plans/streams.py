"""Streaming jobs over a folder of tables, run until every stored row has arrived.

Each function streams one table's files (``availableNow``), keeps its checkpoint and
outputs in a fresh folder under the shared scratch folder, and returns the final
result once the stream has caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscan import schemas
from shelfscan.plans.card_export import CARD_STATUS_RULES_SQL
from shelfscan.settings import fresh_folder
from shelfscan.sources import tables
from shelfscan.streaming import jobs


def _stream(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    return jobs.file_stream(spark, tables.table_stream_path(tables_dir, name), schema)


def stream_card_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_folder(spark, "stream-status-counts")
    counts = jobs.status_counts_stream(_stream(spark, tables_dir, "card_texts", schemas.CARD_TEXTS))
    return jobs.run_counts_stream(counts, f"{out}/counts", f"{out}/checkpoint", jobs.STATUS_COUNTS).read()


def stream_daily_offer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_folder(spark, "stream-daily-offers")
    counts = jobs.daily_offer_counts_stream(_stream(spark, tables_dir, "card_texts", schemas.CARD_TEXTS))
    return jobs.run_counts_stream(counts, f"{out}/counts", f"{out}/checkpoint", jobs.DAILY_OFFERS).read()


def stream_page_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_folder(spark, "stream-pages")
    jobs.dedupe_pages_stream(_stream(spark, tables_dir, "listing_pages", schemas.LISTING_PAGES),
                             f"{out}/pages", f"{out}/checkpoint")
    return spark.read.schema(schemas.LISTING_PAGES).parquet(f"{out}/pages")


def stream_extract_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_folder(spark, "stream-offers")
    jobs.land_parsed_pages(_stream(spark, tables_dir, "listing_pages", schemas.LISTING_PAGES),
                           tables.categories(spark, tables_dir), f"{out}/parsed", f"{out}/checkpoint")
    return jobs.offers_of_landed_pages(spark, f"{out}/parsed")


def stream_feed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_folder(spark, "stream-feed")
    jobs.land_feed(_stream(spark, tables_dir, "offer_feed", schemas.OFFER_FEED),
                   f"{out}/landed", f"{out}/checkpoint")
    return jobs.load_landed_feed(spark, f"{out}/landed", f"{out}/products").read()


# Reference SQL (DuckDB): what each stream's result holds once every row has arrived.
STREAM_CARD_STATUS_COUNTS_SQL = f"""
WITH cards AS (SELECT DISTINCT capture_seq, card_pos, category, name, price_text FROM card_texts),
rated AS ({CARD_STATUS_RULES_SQL})
SELECT category, status, count(*) AS cards FROM rated GROUP BY category, status
"""

STREAM_DAILY_OFFER_COUNTS_SQL = f"""
WITH cards AS (SELECT DISTINCT capture_seq, card_pos, category, name, price_text, captured_at FROM card_texts),
rated AS ({CARD_STATUS_RULES_SQL})
SELECT category, CAST(captured_at AS DATE) AS day, count(*) AS offers
FROM rated WHERE status = 'ok' GROUP BY category, CAST(captured_at AS DATE)
"""

STREAM_PAGE_DEDUPE_SQL = "SELECT DISTINCT category, capture_seq, captured_at, html FROM listing_pages"
