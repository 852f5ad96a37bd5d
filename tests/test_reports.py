"""Reports without an exact statement in SQL: estimates against exact counts, and
page and product reports against plain-Python walks over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from conftest import rows_of, spark_rows
from shelfscan.functions.markup import read_listing_page
from shelfscan.plans import card_export, listing, streams


def test_distinct_name_estimates_are_within_five_percent(spark, sf001):
    offers = card_export.card_offers(spark, sf001)
    exact = {r.category_ord: r.n for r in
             offers.groupBy("category_ord").agg(F.count_distinct("name").alias("n")).collect()}
    estimates = {r.category_ord: r.names for r in card_export.approx_distinct_names(spark, sf001).collect()}
    assert estimates.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(estimates[key] - n) <= 0.05 * n


def test_median_estimates_are_within_one_percent_of_the_middle_rank(spark, sf001):
    prices = defaultdict(list)
    for r in card_export.card_offers(spark, sf001).select("category_ord", "price_min").collect():
        prices[r.category_ord].append(float(r.price_min))
    medians = {r.category_ord: r.median_min for r in card_export.approx_median_prices(spark, sf001).collect()}
    assert medians.keys() == prices.keys()
    for key, values in prices.items():
        n = len(values)
        below = sum(v < medians[key] for v in values)
        at_or_below = sum(v <= medians[key] for v in values)
        assert medians[key] in values
        # Some rank held by the estimate lies within 0.01 n of n / 2.
        assert below - 0.01 * n <= n / 2 <= at_or_below + 0.01 * n


def test_product_changes_by_hand(spark, odd):
    new = {r.name: (r.price_min, r.price_max) for r in listing.refresh_products(spark, odd).collect()
           if r.name is not None}
    old = {r.name: (r.price_min, r.price_max)
           for r in spark.read.parquet(f"{odd}/stored_products.parquet").collect() if r.name is not None}
    want = []
    for name in new.keys() | old.keys():
        n, o = new.get(name, (None, None)), old.get(name, (None, None))
        change = ("added" if name not in old else "removed" if name not in new
                  else "changed" if n != o else "same")
        want.append((name, change, *o, *n))
    assert spark_rows(listing.product_changes(spark, odd)) == rows_of(want)


def test_pages_per_day_by_hand(spark, odd):
    counts = defaultdict(Counter)
    for r in spark.read.parquet(f"{odd}/listing_pages.parquet").distinct().collect():
        cards, _ = read_listing_page(r.html)
        day = dt.datetime.fromtimestamp(r.captured_at.timestamp(), dt.timezone.utc).date()
        c = counts[(r.category, day)]
        c["pages"] += 1
        c["cards"] += len(cards)
        c["empty"] += not cards
    want = [(cat, day, c["pages"], c["cards"], c["empty"]) for (cat, day), c in counts.items()]
    assert spark_rows(listing.pages_per_day(spark, odd)) == rows_of(want)


def test_streamed_offers_equal_the_batch_extraction(spark, odd):
    assert spark_rows(streams.stream_extract_offers(spark, odd)) == \
        spark_rows(listing.extract_offers(spark, odd))
