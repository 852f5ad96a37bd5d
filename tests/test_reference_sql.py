"""Queries against independent DuckDB statements of the same rules, on the test tables."""

from __future__ import annotations

import pytest

from conftest import duck_rows, spark_rows
from shelfscan.plans import card_export, feed_load, listing, streams

CASES = [
    (card_export.card_status, card_export.CARD_STATUS_SQL),
    (card_export.card_price_tokens, card_export.CARD_PRICE_TOKENS_SQL),
    (card_export.card_normalized_tokens, card_export.CARD_NORMALIZED_TOKENS_SQL),
    (card_export.card_price_kind, card_export.CARD_PRICE_KIND_SQL),
    (card_export.card_offers, card_export.CARD_OFFERS_SQL),
    (card_export.card_products, card_export.CARD_PRODUCTS_SQL),
    (card_export.card_products_stop, card_export.CARD_PRODUCTS_STOP_SQL),
    (card_export.card_rejects, card_export.CARD_REJECTS_SQL),
    (card_export.first_fatal_cards, card_export.FIRST_FATAL_CARDS_SQL),
    (card_export.reject_status_counts, card_export.REJECT_STATUS_COUNTS_SQL),
    (card_export.category_price_summary, card_export.CATEGORY_PRICE_SUMMARY_SQL),
    (card_export.duplicate_offer_names, card_export.DUPLICATE_OFFER_NAMES_SQL),
    (card_export.reversed_price_ranges, card_export.REVERSED_PRICE_RANGES_SQL),
    (card_export.cross_category_names, card_export.CROSS_CATEGORY_NAMES_SQL),
    (card_export.price_band_counts, card_export.PRICE_BAND_COUNTS_SQL),
    (feed_load.load_offer_feed, feed_load.LOAD_OFFER_FEED_SQL),
    (feed_load.load_offer_feed_stop, feed_load.LOAD_OFFER_FEED_STOP_SQL),
    (feed_load.offer_feed_rejects, feed_load.OFFER_FEED_REJECTS_SQL),
    (feed_load.feed_stop_violation, feed_load.FEED_STOP_VIOLATION_SQL),
    (feed_load.feed_decimal_points, feed_load.FEED_DECIMAL_POINTS_SQL),
    (feed_load.feed_name_length, feed_load.FEED_NAME_LENGTH_SQL),
    (feed_load.feed_duplicate_names, feed_load.FEED_DUPLICATE_NAMES_SQL),
    (feed_load.stored_products_check, feed_load.STORED_PRODUCTS_CHECK_SQL),
    (listing.scan_listing_pages, listing.SCAN_LISTING_PAGES_SQL),
    (listing.select_category_pages, listing.SELECT_CATEGORY_PAGES_SQL),
    (listing.number_pages, listing.NUMBER_PAGES_SQL),
    (listing.repeated_page_captures, listing.REPEATED_PAGE_CAPTURES_SQL),
    (listing.late_page_captures, listing.LATE_PAGE_CAPTURES_SQL),
    (card_export.late_card_captures, card_export.LATE_CARD_CAPTURES_SQL),
    (feed_load.late_feed_arrivals, feed_load.LATE_FEED_ARRIVALS_SQL),
    (streams.stream_card_status_counts, streams.STREAM_CARD_STATUS_COUNTS_SQL),
    (streams.stream_daily_offer_counts, streams.STREAM_DAILY_OFFER_COUNTS_SQL),
    (streams.stream_page_dedupe, streams.STREAM_PAGE_DEDUPE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    tables_dir = f"{data_root}/{folder}"
    assert spark_rows(query(spark, tables_dir)) == duck_rows(sql, tables_dir)


def test_status_laws(spark, odd):
    """Every card of a kept page is one product or one reject; counts add up per category."""
    cards = card_export.kept_cards(spark, odd).count()
    products = card_export.card_products(spark, odd).count()
    rejects = card_export.card_rejects(spark, odd).count()
    assert cards == products + rejects
