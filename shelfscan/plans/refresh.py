"""Whole jobs over captured listing pages: extract offers, then refresh the product table.

Plan of one run::

    listing_pages --(exact category label, broadcast)--> listed pages
      --(parse once, drop html, combine copies; staged)--> parsed pages
      --(page numbers by range partitions; first terminal page per category)--> kept pages
      --(explode cards, status by column expressions)--> cards
      --[stop: first fatal card per category]--> offers
      --(length rule; first of each name by map-side min_by; anti join for losers)-->
      --[stop: rows before the first refused one]--> kept offers
      --(ids by range partitions and offsets)--> staged product rows --> table snapshot

Two policies: ``quarantine`` (default) sends bad cards and refused names to the rejects
and goes on; ``stop`` keeps the original crawler's behaviour, where a fatal card ends its
category and the first refused name ends the load, with the rows before it kept.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.functions import prices
from shelfscan.operators import cards as card_ops
from shelfscan.operators import loading, pages
from shelfscan.operators.categories import select_categories
from shelfscan.schemas import CRAWL_KEY, REJECT_COLUMNS, REJECTS
from shelfscan.settings import stage, temporary_stages
from shelfscan.sinks.product_table import ProductTable, SnapshotTable

QUARANTINE, STOP = "quarantine", "stop"


class Extraction(NamedTuple):
    kept_pages: DataFrame   # kept pages with category_ord, page_no, cards, next_class
    cards: DataFrame        # cards of kept pages with crawl key, status and bounds


class LoadPlan(NamedTuple):
    kept: DataFrame         # offers that become products, with ``id`` and ``stored_name``
    rejects: DataFrame      # REJECT_COLUMNS: refused cards and offers
    violations: DataFrame   # offers that the table was sent and refused (length, repeated name)
    first_violation: object   # under ``stop``: the refused offer that ends the load
    cards: DataFrame        # the staged cards that the run reached, with status and bounds


def parsed_listed_pages(listing_pages: DataFrame, categories: DataFrame) -> DataFrame:
    """Pages of the listed categories, parsed once and staged in the scratch folder."""
    scan = pages.spread_for_python(listing_pages.select("category", "capture_seq", "html"))
    listed = select_categories(scan, categories)
    return stage(pages.parse_pages(listed, spread=False), "parsed-pages")


def extract(listing_pages: DataFrame, categories: DataFrame) -> Extraction:
    parsed = parsed_listed_pages(listing_pages, categories)
    kept = pages.pagination_cutoff(parsed)
    return Extraction(kept, pages.kept_page_cards(kept))


def extract_offers(listing_pages: DataFrame, categories: DataFrame, on_error: str = QUARANTINE) -> DataFrame:
    """Accepted offers before any table constraint; repeated and long names kept."""
    cards = extract(listing_pages, categories).cards
    if on_error == STOP:
        cards = card_ops.stop_at_first_fatal(stage(cards, "rated-cards"))
    return card_ops.offers(cards)


def plan_load(cards: DataFrame, on_error: str = QUARANTINE,
              existing_names: DataFrame | None = None, start=1) -> LoadPlan:
    """From cards with status to numbered products and rejects, in crawl order.

    The rated cards are staged once: the rejects, the length rule, the winners of
    each name and the losers all read them, and none of them re-runs the upstream
    deduplication, parsing or page numbering.
    """
    cards = stage(cards.select(*REJECT_COLUMNS[:-1], "status", "price_min", "price_max"), "rated-cards")
    if on_error == STOP:
        cards = card_ops.reached_cards(cards)
    offers = card_ops.offers(cards)
    result = loading.enforce_constraints(offers, CRAWL_KEY, existing_names=existing_names)
    kept, refused, first = result.kept, result.rejects, None
    if on_error == STOP:
        kept, first = loading.stop_at_first_violation(kept, refused, CRAWL_KEY)
        # The load ends with its first refusal; the offers after it were never tried.
        refused = loading.rows_at(refused, first, CRAWL_KEY)
    numbered = loading.assign_ids(kept, CRAWL_KEY, start)
    bad_cards = cards.filter(F.col("status") != prices.OK).select(*REJECT_COLUMNS)
    rejects = bad_cards.unionByName(refused.select(*REJECT_COLUMNS))
    return LoadPlan(numbered, rejects, refused, first, cards)


class RefreshResult(NamedTuple):
    table: ProductTable
    kept: DataFrame        # staged products with their crawl key (category_ord, ...)
    rejects: DataFrame
    kept_pages: DataFrame
    cards: DataFrame


def refresh_products(spark: SparkSession, listing_pages: DataFrame, categories: DataFrame,
                     table_root: str, rejects_path: str, on_error: str = QUARANTINE) -> RefreshResult:
    """Replace the product table with this run's offers.

    The numbered rows are staged first (checkpointed while their ids are assigned); the
    table is replaced only when they are complete, so a failed run leaves the previous
    table as it was. Under ``stop`` the rows before
    the first refused offer are written, then ``LoadStopped`` reports that offer.
    """
    extraction = extract(listing_pages, categories)
    plan = plan_load(extraction.cards, on_error)
    kept = plan.kept
    rejects = SnapshotTable(spark, rejects_path, REJECTS)
    rejects.replace(plan.rejects)
    table = ProductTable(spark, table_root)
    table.replace(loading.product_rows(kept))
    result = RefreshResult(table, kept, rejects.read(), extraction.kept_pages, plan.cards)
    if on_error == STOP and plan.first_violation is not None:
        raise loading.LoadStopped(plan.first_violation)
    return result


def append_products(spark: SparkSession, listing_pages: DataFrame, categories: DataFrame,
                    table_root: str, rejects_path: str) -> ProductTable:
    """Append this run's offers, skipping names the table already holds.

    New ids continue after the table's largest id. Existing rows are not rewritten.
    """
    table = ProductTable(spark, table_root)
    table.create_if_absent()
    current = table.read()
    start = current.select(F.coalesce(F.max("id"), F.lit(0)) + 1).scalar()
    with temporary_stages(spark):
        extraction = extract(listing_pages, categories)
        plan = plan_load(extraction.cards, QUARANTINE, existing_names=current.select("name"), start=start)
        SnapshotTable(spark, rejects_path, REJECTS).replace(plan.rejects)
        table.append(loading.product_rows(plan.kept))
    return table


def run_counts(categories: DataFrame, result: RefreshResult) -> DataFrame:
    """Pages, cards, offers, rejects and products of a refresh per category."""
    pages_n = result.kept_pages.groupBy("category_ord").agg(F.count(F.lit(1)).alias("pages"))
    cards_n = (result.cards.groupBy("category_ord")
               .agg(F.count(F.lit(1)).alias("cards"),
                    F.count_if(F.col("status") == prices.OK).alias("offers")))
    rejects_n = result.rejects.groupBy("category_ord").agg(F.count(F.lit(1)).alias("rejects"))
    products_n = result.kept.groupBy("category_ord").agg(F.count(F.lit(1)).alias("products"))
    out = categories
    for part in (pages_n, cards_n, rejects_n, products_n):
        out = out.join(part, "category_ord", "left")
    counts = ["pages", "cards", "offers", "rejects", "products"]
    return out.select("category_ord", "category",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def top_priced_products(result: RefreshResult, k: int = 10) -> DataFrame:
    """The ``k`` highest ``price_max`` products per category, ties by smaller id.

    The rank filter lets Spark cut each category to ``k`` rows inside every task
    before the shuffle (a partial window group limit).
    """
    from pyspark.sql import Window
    w = Window.partitionBy("category_ord").orderBy(F.col("price_max").desc(), F.col("id"))
    return (result.kept.select("category_ord", "id", F.col("stored_name").alias("name"), "price_max")
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("category_ord", F.col("rank").cast("int"), "id", "name", "price_max"))


def product_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """Compare two product tables by exact name: added, removed, changed or same."""
    n = new.filter(F.col("name").isNotNull()).select(
        "name", F.col("price_min").alias("new_min"), F.col("price_max").alias("new_max"), F.lit(True).alias("_in_new"))
    o = old.filter(F.col("name").isNotNull()).select(
        "name", F.col("price_min").alias("old_min"), F.col("price_max").alias("old_max"), F.lit(True).alias("_in_old"))
    both = n.join(o, "name", "full_outer")
    change = (F.when(F.col("_in_old").isNull(), "added")
              .when(F.col("_in_new").isNull(), "removed")
              .when(~F.col("new_min").eqNullSafe(F.col("old_min"))
                    | ~F.col("new_max").eqNullSafe(F.col("old_max")), "changed")
              .otherwise("same"))
    return both.select("name", change.alias("change"), "old_min", "old_max", "new_min", "new_max")


def refresh_products_jdbc(spark: SparkSession, listing_pages: DataFrame, categories: DataFrame,
                          url: str, table: str, properties: dict | None = None,
                          column_names: dict | None = None) -> DataFrame:
    """Send this run's products to a relational table, replacing its rows.

    The rows are numbered and staged (checkpointed) before the target is touched, so a
    failed extraction never truncates it; the target keeps its definition and
    constraints. Returns the staged rows that were sent.
    """
    from shelfscan.sinks import jdbc
    rows = loading.product_rows(plan_load(extract(listing_pages, categories).cards).kept)
    jdbc.replace_rows(rows, url, table, properties, column_names)
    return rows
