"""Prices of a product over time, and prices that can't be right.

The inputs are offers with ``name``, ``captured_at``, ``price_min`` and ``price_max``. Names are
compared exactly. A very common name may hold a large share of the rows: its prices are counted
on the map side, and its offers are ordered over many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.functions.prices import exceeds_times
from shelfscan.operators.ordering import last_known, middle_value, middle_values
from shelfscan.operators.pages import utc_day
from shelfscan.settings import broadcast_if_small, stage

# A price further from a product's other prices than this factor was probably misread.
MISREAD_FACTOR = 5
# Fewer offers can't tell which of them is wrong.
FEWEST_OFFERS = 3


def misread_offers(offers: DataFrame, factor: int = MISREAD_FACTOR, fewest: int = FEWEST_OFFERS) -> DataFrame:
    """Offers whose ``price_min`` is out of line with the name's middle one, as ``usual_min``.

    Few pairs of name and price are out of line; the offers are joined with those pairs, so a
    common name is split by its prices.
    """
    offers = stage(offers, "offers")
    usual = middle_values(offers, ["name"], "price_min").withColumnRenamed("middle", "usual_min")
    wrong = usual.filter((F.col("total") >= fewest)
                         & (exceeds_times(F.col("price_min"), factor, F.col("usual_min"))
                            | exceeds_times(F.col("usual_min"), factor, F.col("price_min"))))
    return offers.join(wrong.select("name", "price_min", "usual_min"), ["name", "price_min"])


def first_of_each_moment(offers: DataFrame, order: Sequence[str]) -> DataFrame:
    """One offer for each name and capture time: the first by ``order``."""
    prices = F.struct("price_min", "price_max")
    return (offers.groupBy("name", "captured_at").agg(F.min_by(prices, F.struct(*order)).alias("_prices"))
            .select("name", "captured_at", "_prices.price_min", "_prices.price_max"))


def price_changes(offers: DataFrame) -> DataFrame:
    """The offers whose prices differ from those of the name's offer before, or have none before.

    ``offers`` holds each name and capture time once.
    """
    prices = F.struct("price_min", "price_max")
    return (last_known(offers, ["name"], ["captured_at"], prices, "_before")
            .filter(F.col("_before").isNull() | (F.col("_before") != prices)).drop("_before"))


def price_periods(offers: DataFrame) -> DataFrame:
    """name, valid_from, valid_to, price_min, price_max: stretches of successive equal prices.

    A period ends where the name's next one begins; the last has no end.
    """
    changes = price_changes(offers)
    followed = last_known(changes, ["name"], [F.col("captured_at").desc()], F.col("captured_at"), "valid_to")
    return followed.select("name", F.col("captured_at").alias("valid_from"), "valid_to", "price_min", "price_max")


def category_price_index(offers: DataFrame, factor: int = MISREAD_FACTOR) -> DataFrame:
    """A chained daily index per category: category_ord, category, day, matched, change, price_index.

    Each day is compared with the category's previous day that has offers, over the names priced
    on both. ``change`` is the geometric mean of their price ratios; names whose price moved by
    more than ``factor`` are taken as misread.
    """
    category = ["category_ord", "category"]
    dated = offers.select(*category, "name", "price_min", utc_day("captured_at").alias("day"))
    daily = stage(middle_value(dated, [*category, "day", "name"], "price_min"), "daily-prices")
    # One row for each category and calendar day.
    by_day = Window.partitionBy(*category).orderBy("day")
    days = daily.select(*category, "day").distinct().withColumn("next_day", F.lead("day").over(by_day))
    before = (daily.join(broadcast_if_small(days), [*category, "day"]).filter("next_day IS NOT NULL")
              .select(*category, F.col("next_day").alias("day"), "name", F.col("middle").alias("_before")))
    now, then = F.col("middle"), F.col("_before")
    matched = (daily.join(before, [*category, "day", "name"])
               .filter(~exceeds_times(now, factor, then) & ~exceeds_times(then, factor, now))
               .groupBy(*category, "day")
               .agg(F.count(F.lit(1)).alias("matched"),
                    F.avg(F.log(now.cast("double") / then.cast("double"))).alias("_log")))
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    return (days.join(matched, [*category, "day"], "left")
            .select(*category, "day", F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
                    F.exp("_log").alias("change"),
                    (100 * F.exp(F.coalesce(F.sum("_log").over(so_far), F.lit(0.0)))).alias("price_index")))
