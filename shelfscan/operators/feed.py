"""Offers sent straight to the loader: the table's own rules, with no price threshold.

A fed bound is text such as ``1234.50``, ``1234,50`` or ``1.234,50``. As the loader
does, commas become dots (and dots stay), so ``1.234,50`` turns into ``1.234.50`` and
is refused. Rows are refused with the first reason that applies: ``invalid_price``,
``price_overflow``, ``name_too_long``, ``duplicate_name``; rows load in ``feed_seq``
order, and NULL names are accepted without clashing.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.functions import prices
from shelfscan.operators import loading
from shelfscan.operators.ordering import late_rows
from shelfscan.settings import stage

FEED_KEY = ["feed_seq"]
FEED_COLUMNS = ["feed_seq", "name", "price_min", "price_max"]
INVALID_PRICE = "invalid_price"
PRICE_OVERFLOW = prices.PRICE_OVERFLOW


class FeedLoad(NamedTuple):
    kept: DataFrame      # feed rows with ``id`` and ``stored_name`` and exact bounds
    rejects: DataFrame   # feed_seq, name, price_min, price_max (as sent), status
    first_violation: object = None   # under ``stop``: the refused row that ends the load


def distinct_feed(feed: DataFrame) -> DataFrame:
    """Exact repeats count once (rows sharing feed_seq are copies)."""
    return feed.select(*FEED_COLUMNS).distinct()


def bound_text(text: Column) -> Column:
    """Commas to dots, outer white space removed."""
    return F.regexp_replace(prices.decimal_comma_to_point(text), prices.OUTER_SPACE_PATTERN, "")


def is_valid_bound(text: Column) -> Column:
    return F.coalesce(bound_text(text).rlike(prices.SIGNED_NUMBER_PATTERN), F.lit(False))


def feed_name_length(feed: DataFrame) -> DataFrame:
    rows = distinct_feed(feed)
    too_long = loading.name_too_long(F.col("name"))
    return rows.select("feed_seq", F.when(~too_long, loading.stored_name(F.col("name"))).alias("stored_name"),
                       too_long.alias("too_long"))


def feed_decimal_points(feed: DataFrame) -> DataFrame:
    rows = distinct_feed(feed)
    return rows.select("feed_seq", prices.decimal_comma_to_point(F.col("price_min")).alias("price_min"),
                       prices.decimal_comma_to_point(F.col("price_max")).alias("price_max"))


def feed_duplicate_names(feed: DataFrame) -> DataFrame:
    """Exact names on two or more distinct feed rows, with the first feed_seq."""
    return (distinct_feed(feed).filter(F.col("name").isNotNull())
            .groupBy("name")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("feed_seq").alias("first_feed_seq"))
            .filter(F.col("rows") > 1))


def late_feed_arrivals(feed: DataFrame) -> DataFrame:
    """Fed rows received later than some row that follows them in ``feed_seq`` order.

    Copies share ``feed_seq``; each fed row counts once, with its earliest arrival.
    """
    per_row = feed.groupBy("feed_seq").agg(F.min("received_at").alias("received_at"))
    return late_rows(per_row, [], "feed_seq", "received_at")


def with_bounds(rows: DataFrame) -> DataFrame:
    """Add the exact bounds ``_min`` and ``_max``, and why they can't be read, if they can't."""
    valid = is_valid_bound(F.col("price_min")) & is_valid_bound(F.col("price_max"))
    low = prices.as_price(bound_text(F.col("price_min")))
    high = prices.as_price(bound_text(F.col("price_max")))
    return (rows.withColumn("_min", F.when(valid, low)).withColumn("_max", F.when(valid, high))
            .withColumn("_price_status",
                        F.when(~valid, INVALID_PRICE)
                        .when(F.col("_min").isNull() | F.col("_max").isNull(), PRICE_OVERFLOW)))


def priced_offers(feed: DataFrame) -> DataFrame:
    """Fed offers with readable bounds: feed_seq, name, received_at, price_min, price_max.

    No rule on names applies. Exact repeats count once.
    """
    rows = feed.select(*FEED_COLUMNS, "received_at").distinct()
    return (with_bounds(rows).filter(F.col("_price_status").isNull())
            .select("feed_seq", "name", "received_at", F.col("_min").alias("price_min"), F.col("_max").alias("price_max")))


def check_feed(feed: DataFrame, existing_names: DataFrame | None = None) -> FeedLoad:
    """Rows the table accepts (not yet numbered), and refused rows with their reason."""
    checked = stage(with_bounds(distinct_feed(feed)), "feed-rows")
    price_rejects = (checked.filter(F.col("_price_status").isNotNull())
                     .select(*FEED_COLUMNS, F.col("_price_status").alias("status")))
    priced = (checked.filter(F.col("_price_status").isNull())
              .select("feed_seq", "name", F.col("price_min").alias("sent_min"),
                      F.col("price_max").alias("sent_max"),
                      F.col("_min").alias("price_min"), F.col("_max").alias("price_max")))
    result = loading.enforce_constraints(priced, FEED_KEY, existing_names=existing_names)
    name_rejects = result.rejects.select("feed_seq", "name", F.col("sent_min").alias("price_min"),
                                         F.col("sent_max").alias("price_max"), "status")
    return FeedLoad(result.kept, price_rejects.unionByName(name_rejects))


def plan_feed_load(feed: DataFrame, stop: bool = False, existing_names: DataFrame | None = None,
                   start=1) -> FeedLoad:
    """Numbered rows the table accepts, and refused rows with their reason.

    Under ``stop`` only the rows before the first refused one are kept.
    """
    checked = check_feed(feed, existing_names)
    kept, first = checked.kept, None
    if stop:
        kept, first = loading.stop_at_first_violation(kept, checked.rejects, FEED_KEY)
    return FeedLoad(loading.assign_ids(kept, FEED_KEY, start), checked.rejects, first)


def first_refused_row(feed: DataFrame) -> DataFrame:
    """The fed row that ends a stop-policy load: the first refused one, or no row."""
    return check_feed(feed).rejects.orderBy(*FEED_KEY).limit(1)
