"""Card-level steps: status of each card, pagination of card exports, offers, stop rules.

Works on any frame of cards that carries ``capture_seq`` and ``card_pos`` (the card
texts export, or cards read out of listing pages). A page is one ``capture_seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.functions import prices
from shelfscan.operators.categories import select_categories
from shelfscan.operators.ordering import rank_within
from shelfscan.schemas import OFFER_COLUMNS
from shelfscan.settings import broadcast_if_small

CARD_KEY = ["capture_seq", "card_pos"]


def distinct_cards(cards: DataFrame) -> DataFrame:
    """Exact repeats count once (rows sharing capture_seq and card_pos are copies).

    ``distinct`` runs as a hash aggregation that combines copies on the map side,
    so a card copied many times crosses the network once per task.
    """
    return cards.distinct()


def card_status(card_texts: DataFrame) -> DataFrame:
    """Every exported card with its status and, for accepted ones, its price bounds."""
    cards = distinct_cards(card_texts.select("capture_seq", "card_pos", "category", "name", "price_text"))
    return prices.with_card_status(cards).select(
        "capture_seq", "card_pos", "category", "status", "price_min", "price_max")


def card_price_tokens(card_texts: DataFrame) -> DataFrame:
    cards = distinct_cards(card_texts.select("capture_seq", "card_pos", "price_text"))
    return cards.filter(F.col("price_text").isNotNull()).select(
        "capture_seq", "card_pos", prices.price_tokens(F.col("price_text")).alias("tokens"))


def card_normalized_tokens(card_texts: DataFrame) -> DataFrame:
    return card_price_tokens(card_texts).select(
        "capture_seq", "card_pos", prices.normalized_tokens(F.col("tokens")).alias("tokens"))


def card_price_kind(card_texts: DataFrame) -> DataFrame:
    return card_price_tokens(card_texts).select(
        "capture_seq", "card_pos", prices.price_kind(F.col("tokens")).alias("kind"))


def is_terminal_next(next_class) -> F.Column:
    """A page ends its category when Next is absent or marked disabled on the anchor."""
    return next_class.isNull() | next_class.contains("disabled")


def kept_pages(pages: DataFrame) -> DataFrame:
    """Number each category's pages and keep them up to the first terminal page.

    ``pages`` holds one row per (category_ord, capture_seq) with a boolean
    ``terminal``. Returns the kept pages with ``page_no`` (1, 2, ... in capture
    order). Only the page keys are numbered (and staged), so page contents such as
    card lists are never rewritten for it; they meet the numbers in one join. The
    cut-off is the smallest terminal ``capture_seq`` per category: a table of one
    row per category, read from the staged numbers.
    """
    keys = ["category_ord", "capture_seq"]
    numbered = rank_within(pages.select(*keys, "terminal"), ["category_ord"], "capture_seq", "page_no")
    cut = (numbered.filter("terminal").groupBy("category_ord")
           .agg(F.min("capture_seq").alias("_cut")))
    kept = (numbered.join(broadcast_if_small(cut), "category_ord", "left")
            .filter(F.col("_cut").isNull() | (F.col("capture_seq") <= F.col("_cut")))
            .drop("_cut"))
    if set(pages.columns) <= {*keys, "terminal"}:
        return kept
    return pages.join(kept.select(*keys, "page_no"), keys)


def exported_cards_of_kept_pages(card_texts: DataFrame, categories: DataFrame, *more: str) -> DataFrame:
    """Cards of the listed categories' kept pages, with status, category_ord and page_no.

    ``more`` names further columns of the export to keep.

    Whether a page ends its category does not change when a card is copied, so the
    page table (one row per page) is aggregated straight from the listed rows, on
    the map side and from three columns of the scan. The cards themselves are
    deduplicated once and joined with the kept pages.
    """
    listed = select_categories(card_texts.select(
        "category", "capture_seq", "card_pos", "name", "price_text", "next_class", *more), categories)
    pages = (listed.groupBy("category_ord", "capture_seq")
             .agg(F.bool_or(is_terminal_next(F.col("next_class"))).alias("terminal")))
    kept = kept_pages(pages).select("category_ord", "capture_seq", "page_no")
    cards = distinct_cards(listed.drop("next_class"))
    return prices.with_card_status(cards.join(kept, ["category_ord", "capture_seq"]))


def offers(cards: DataFrame, *more: str) -> DataFrame:
    """Accepted cards, in the offer layout, with any further columns named in ``more``."""
    return cards.filter(F.col("status") == prices.OK).select(*OFFER_COLUMNS, *more)


def reached_cards(cards: DataFrame) -> DataFrame:
    """Per category, the cards up to and including the first fatal one, which ends its crawl.

    The first fatal card per category is a table of one row per category; no window orders
    the cards of a category in one task. ``cards`` is read twice, so stage it first.
    """
    first = (cards.filter(prices.is_fatal(F.col("status"))).groupBy("category_ord")
             .agg(F.min(F.struct("page_no", "card_pos")).alias("_fatal")))
    return (cards.join(broadcast_if_small(first), "category_ord", "left")
            .filter(F.col("_fatal").isNull() | (F.struct("page_no", "card_pos") <= F.col("_fatal")))
            .drop("_fatal"))


def stop_at_first_fatal(cards: DataFrame) -> DataFrame:
    """Drop, per category, the first fatal card and every later card."""
    return reached_cards(cards).filter(~prices.is_fatal(F.col("status")))


def first_fatal_cards(cards: DataFrame) -> DataFrame:
    """Per category, the first fatal card and how many accepted cards precede and follow it."""
    first = (cards.filter(prices.is_fatal(F.col("status"))).groupBy("category_ord", "category")
             .agg(F.min(F.struct("page_no", "card_pos", "status")).alias("_fatal")))
    pos = F.struct("page_no", "card_pos")
    fatal_pos = F.struct(F.col("_fatal.page_no"), F.col("_fatal.card_pos"))
    counts = (cards.filter(F.col("status") == prices.OK)
              .join(broadcast_if_small(first.select("category_ord", "_fatal")), "category_ord")
              .groupBy("category_ord")
              .agg(F.count_if(pos < fatal_pos).alias("offers_before"),
                   F.count_if(pos > fatal_pos).alias("offers_after")))
    return (first.join(counts, "category_ord", "left")
            .select("category_ord", "category",
                    F.col("_fatal.page_no").alias("page_no"), F.col("_fatal.card_pos").alias("card_pos"),
                    F.col("_fatal.status").alias("status"),
                    F.coalesce("offers_before", F.lit(0)).cast("bigint").alias("offers_before"),
                    F.coalesce("offers_after", F.lit(0)).cast("bigint").alias("offers_after")))
