"""Reports over offers and cards: counts, spans, repeats and estimates per category.

All are aggregations that Spark pre-aggregates on the map side, so a product name or
category holding a large share of the rows reaches each shuffle once per task.
Per-name category sets are bounded by the number of listed categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-name estimate; 1% keeps a 5% bound
# at five standard deviations.
DISTINCT_NAMES_RSD = 0.01
# Rank accuracy of the median estimate: rank error at most n / accuracy.
MEDIAN_ACCURACY = 10_000


def category_price_summary(offers: DataFrame) -> DataFrame:
    spans = (offers.groupBy("category_ord", "category")
             .agg(F.count(F.lit(1)).alias("offers"), F.min("price_min").alias("low"),
                  F.max("price_max").alias("high"),
                  F.avg(F.col("price_min").cast("double")).alias("mean_min")))
    names = (offers.select("category_ord", "name").distinct()
             .groupBy("category_ord").agg(F.count("name").alias("names")))
    return (spans.join(names, "category_ord", "left")
            .select("category_ord", "category", "offers",
                    F.coalesce("names", F.lit(0)).cast("bigint").alias("names"),
                    "low", "high", "mean_min"))


def duplicate_offer_names(offers: DataFrame) -> DataFrame:
    first = F.min(F.struct("category_ord", "page_no", "card_pos"))
    return (offers.filter(F.col("name").isNotNull()).groupBy("name")
            .agg(F.count(F.lit(1)).alias("offers"),
                 F.size(F.collect_set("category_ord")).cast("bigint").alias("categories"),
                 first.alias("_first"))
            .filter(F.col("offers") >= 2)
            .select("name", "offers", "categories",
                    F.col("_first.category_ord").alias("first_category_ord"),
                    F.col("_first.page_no").alias("first_page_no"),
                    F.col("_first.card_pos").alias("first_card_pos")))


def reversed_price_ranges(offers: DataFrame) -> DataFrame:
    return (offers.filter(F.col("price_max") < F.col("price_min"))
            .select("category_ord", "page_no", "card_pos", "name", "price_min", "price_max"))


def cross_category_names(offers: DataFrame) -> DataFrame:
    sets = (offers.filter(F.col("name").isNotNull()).groupBy("name")
            .agg(F.array_sort(F.collect_set(F.struct("category_ord", "category"))).alias("_cats")))
    return (sets.filter(F.size("_cats") >= 2)
            .select("name", F.size("_cats").cast("bigint").alias("categories"),
                    F.transform("_cats", lambda c: c["category"]).alias("category_list")))


def price_band(price) -> F.Column:
    """floor(log10(price)) for a price above 1, exactly: integer digits minus one."""
    return (F.length(F.floor(price).cast("string")) - 1).cast("int")


def price_band_counts(offers: DataFrame) -> DataFrame:
    return (offers.groupBy("category_ord", price_band(F.col("price_min")).alias("band"))
            .agg(F.count(F.lit(1)).alias("offers")))


def approx_distinct_names(offers: DataFrame) -> DataFrame:
    return (offers.groupBy("category_ord")
            .agg(F.approx_count_distinct("name", DISTINCT_NAMES_RSD).cast("bigint").alias("names")))


def approx_median_prices(offers: DataFrame) -> DataFrame:
    return (offers.groupBy("category_ord")
            .agg(F.percentile_approx(F.col("price_min").cast("double"), 0.5, MEDIAN_ACCURACY)
                 .alias("median_min")))


def status_counts(card_status: DataFrame) -> DataFrame:
    """Cards per category label (as stored) and status."""
    return card_status.groupBy("category", "status").agg(F.count(F.lit(1)).alias("cards"))


def daily_offer_counts(card_status: DataFrame, day_col: str = "day") -> DataFrame:
    return (card_status.filter(F.col("status") == "ok").groupBy("category", day_col)
            .agg(F.count(F.lit(1)).alias("offers")))


def stored_products_check(products: DataFrame) -> DataFrame:
    """One row per constraint violation of an existing product table.

    Held ids and names are counted by aggregation and joined back; a name held by
    many rows is split across tasks by adaptive skew-join handling.
    """
    dup_ids = (products.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("id"))
    dup_names = (products.filter(F.col("name").isNotNull()).groupBy("name")
                 .agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("name"))
    by_id = products.join(dup_ids, "id", "left_semi").select("id", F.lit("duplicate_id").alias("rule"))
    by_name = products.join(dup_names, "name", "left_semi").select("id", F.lit("duplicate_name").alias("rule"))
    too_long = products.filter(F.length("name") > 255).select("id", F.lit("name_too_long").alias("rule"))
    return by_id.unionByName(by_name).unionByName(too_long)
