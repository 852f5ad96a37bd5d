"""Jobs over stored listing pages, each taking the session and a folder of tables.

Page reports parse every stored page; crawl jobs keep only the listed categories,
matched by exact label before anything is parsed. Jobs that write put their output in
a fresh folder under the session's shared scratch folder and return what they wrote.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.operators import cards as card_ops
from shelfscan.operators import loading, pages
from shelfscan.operators.categories import select_categories
from shelfscan.plans import refresh
from shelfscan.schemas import CRAWL_KEY, REJECT_COLUMNS, REJECTS
from shelfscan.settings import fresh_folder, temporary_stages
from shelfscan.sinks.product_table import ProductTable, SnapshotTable
from shelfscan.sources import tables


def scan_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored pages with their declared schema; a file with other columns is refused."""
    return tables.listing_pages(spark, tables_dir)


def _parsed_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.parse_pages(tables.listing_pages(spark, tables_dir).select("category", "capture_seq", "html"))


def select_category_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    listed = select_categories(
        tables.listing_pages(spark, tables_dir).select("category", "capture_seq", "captured_at"),
        tables.categories(spark, tables_dir))
    return listed.distinct().select("category_ord", "category", "capture_seq", "captured_at")


def number_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    listed = select_categories(
        tables.listing_pages(spark, tables_dir).select("category", "capture_seq"),
        tables.categories(spark, tables_dir)).distinct()
    return pages.number_pages(listed).select("category_ord", "capture_seq", "page_no")


def page_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_cards(_parsed_all(spark, tables_dir))


def page_next_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_next_links(_parsed_all(spark, tables_dir))


def cards_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.cards_per_page(_parsed_all(spark, tables_dir))


def pages_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = pages.parse_pages(
        tables.listing_pages(spark, tables_dir).select("category", "capture_seq", "captured_at", "html"))
    return pages.pages_per_day(parsed)


def pagination_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = refresh.parsed_listed_pages(tables.listing_pages(spark, tables_dir),
                                         tables.categories(spark, tables_dir))
    return (pages.pagination_cutoff(parsed)
            .select("category_ord", "category", "page_no", "capture_seq", "terminal"))


def category_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = refresh.parsed_listed_pages(tables.listing_pages(spark, tables_dir),
                                         tables.categories(spark, tables_dir))
    return pages.category_progress(pages.pagination_cutoff(parsed))


def category_progress_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    extraction = refresh.extract(tables.listing_pages(spark, tables_dir), tables.categories(spark, tables_dir))
    return pages.category_progress_stop(extraction.kept_pages, extraction.cards)


def repeated_page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.repeated_page_captures(tables.listing_pages(spark, tables_dir))


def late_page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.late_page_captures(tables.listing_pages(spark, tables_dir))


def extract_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.extract_offers(tables.listing_pages(spark, tables_dir), tables.categories(spark, tables_dir))


def extract_offers_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.extract_offers(tables.listing_pages(spark, tables_dir),
                                  tables.categories(spark, tables_dir), refresh.STOP)


def extract_offer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of accepted offers of an extract-only run, duplicates included."""
    return extract_offers_stop(spark, tables_dir).agg(F.count(F.lit(1)).alias("offers"))


def run_refresh(spark: SparkSession, tables_dir: str) -> refresh.RefreshResult:
    """Refresh a product table in a fresh scratch folder; returns the run's result."""
    out = fresh_folder(spark, "refresh")
    return refresh.refresh_products(
        spark, tables.listing_pages(spark, tables_dir), tables.categories(spark, tables_dir),
        f"{out}/products", f"{out}/rejects")


def refresh_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    with temporary_stages(spark):
        table = run_refresh(spark, tables_dir).table
    return table.read()


def _run_refresh_stop(spark: SparkSession, tables_dir: str) -> str:
    """Refresh under the stop policy in a fresh scratch folder; returns the folder.

    The run reports the refused offer as its error after writing.
    """
    out = fresh_folder(spark, "refresh-stop")
    with temporary_stages(spark), suppress(loading.LoadStopped):
        refresh.refresh_products(
            spark, tables.listing_pages(spark, tables_dir), tables.categories(spark, tables_dir),
            f"{out}/products", f"{out}/rejects", refresh.STOP)
    return out


def refresh_products_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product table a stop-policy run leaves: the rows before its first refusal."""
    return ProductTable(spark, f"{_run_refresh_stop(spark, tables_dir)}/products").read()


def refresh_stop_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every card a stop-policy run reached and refused, with those that ended a category
    and the offer that ended the load."""
    rejects = SnapshotTable(spark, f"{_run_refresh_stop(spark, tables_dir)}/rejects", REJECTS)
    return rejects.read().select(*REJECT_COLUMNS)


def refresh_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    with temporary_stages(spark):
        rejects = run_refresh(spark, tables_dir).rejects
    return rejects.select(*REJECT_COLUMNS)


def refresh_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.run_counts(tables.categories(spark, tables_dir), run_refresh(spark, tables_dir))


def top_priced_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.top_priced_products(run_refresh(spark, tables_dir))


def product_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    new = refresh_products(spark, tables_dir)
    return refresh.product_changes(new, tables.stored_products(spark, tables_dir))


def refresh_stop_violation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offer a stop-policy refresh reports as its error (no row when it completes).

    The first fatal card of each category has already ended that category; among the
    offers left, the first one the table refuses ends the load.
    """
    extraction = refresh.extract(tables.listing_pages(spark, tables_dir), tables.categories(spark, tables_dir))
    offers = card_ops.offers(card_ops.stop_at_first_fatal(extraction.cards))
    refused = loading.enforce_constraints(offers, CRAWL_KEY).rejects
    return refused.orderBy(*CRAWL_KEY).limit(1).select(*REJECT_COLUMNS)


# Reference SQL (DuckDB) for the page jobs that need no markup reader, used by the tests.
SCAN_LISTING_PAGES_SQL = "SELECT category, capture_seq, captured_at, html FROM listing_pages"

SELECT_CATEGORY_PAGES_SQL = """
SELECT DISTINCT c.category_ord, p.category, p.capture_seq, p.captured_at
FROM listing_pages p JOIN categories c ON p.category = c.category
"""

NUMBER_PAGES_SQL = """
SELECT category_ord, capture_seq,
       CAST(dense_rank() OVER (PARTITION BY category_ord ORDER BY capture_seq) AS INTEGER) AS page_no
FROM (SELECT DISTINCT c.category_ord, p.capture_seq
      FROM listing_pages p JOIN categories c ON p.category = c.category)
"""

REPEATED_PAGE_CAPTURES_SQL = """
SELECT capture_seq, min(category) AS category, count(*) AS copies,
       count(DISTINCT md5(category || '|' || CAST(captured_at AS VARCHAR) || '|' || html)) = 1 AS identical
FROM listing_pages GROUP BY capture_seq HAVING count(*) > 1
"""

LATE_PAGE_CAPTURES_SQL = """
WITH d AS (SELECT DISTINCT category, capture_seq, captured_at FROM listing_pages),
w AS (SELECT *, min(captured_at) OVER (PARTITION BY category ORDER BY capture_seq
                                        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_min FROM d)
SELECT category, capture_seq, captured_at, epoch_us(captured_at) - epoch_us(later_min) AS delay_us
FROM w WHERE later_min < captured_at
"""
