"""One catalogue over several sources of product names, and names that are slips of others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.functions.names import fold_name
from shelfscan.operators.feed import distinct_feed
from shelfscan.operators.ordering import middle_value, rank_within
from shelfscan.settings import stage

SOURCES = ("site", "feed", "stored")

# The last size in a product name, such as "1,5 l" or "500g": a number that no letter, digit,
# comma or dot precedes, white space, and a unit that no letter or digit follows.
SIZE_PATTERN = r"(?<![\p{L}\p{N},.])([0-9]{1,6}(?:,[0-9]{1,3})?)[\p{Z}\t-\r\x{85}]*([kK]?[gG]|[mM]?[lL]|[uU])(?![\p{L}\p{N}])"


def unify_catalogue(site: DataFrame, feed: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per product: product, spellings, site_price, feed_price, stored_price.

    Each source has ``name`` and ``price_min``. Names that differ only in case, accents or
    padding are one product, whose price in a source is the middle one of its rows there. Equal
    rows are counted before names are folded, so each spelling passes through Python about once.
    """
    rows = [source.select(F.lit(label).alias("source"), "name", "price_min")
            for label, source in zip(SOURCES, (site, feed, stored))]
    counted = (rows[0].union(rows[1]).union(rows[2]).filter("name IS NOT NULL")
               .groupBy("source", "name", "price_min").agg(F.count(F.lit(1)).alias("rows")))
    folded = stage(counted.withColumn("product", fold_name(F.col("name"))), "catalogue-names")
    spellings = folded.groupBy("product").agg(F.count_distinct("name").alias("spellings"))
    prices = middle_value(folded, ["product", "source"], "price_min", "rows").groupBy("product").agg(
        *[F.max(F.when(F.col("source") == label, F.col("middle"))).alias(f"{label}_price") for label in SOURCES])
    return spellings.join(prices, "product", "left")


def _folded(names: DataFrame) -> DataFrame:
    """``names`` with ``folded`` added; rows without a name or with an empty folded one are dropped."""
    return names.filter("name IS NOT NULL").withColumn("folded", fold_name(F.col("name"))).filter("folded <> ''")


def _shortened(names: DataFrame, name: str, position: str) -> DataFrame:
    """Every name whole (position 0) and without each of its characters, by a hash of the rest.

    The hash also covers the name's digits, as names with other digits are never slips.
    """
    digits = F.regexp_replace(name, "[^0-9]", "")

    def without(n: Column) -> Column:
        rest = F.when(n == 0, F.col(name)).otherwise(
            F.concat(F.substring(name, F.lit(1), n - 1), F.substring(name, n + 1, F.length(name))))
        return F.struct(F.xxhash64(rest, digits).alias("rest"), n.alias(position))

    return names.select("*", F.inline(F.transform(F.sequence(F.lit(0), F.length(name)), without)))


def misspelled_names(offer_feed: DataFrame, site_names: DataFrame) -> DataFrame:
    """Fed names that no site name equals, with each site name one typing error away.

    An error is one character missing, added or replaced, or two neighbours swapped. Two such
    names are equal once at most one character is left out of each, so they meet in an index
    of shortened names; the few pairs that meet are then compared exactly.
    """
    fed = (_folded(distinct_feed(offer_feed).groupBy("name").agg(F.count(F.lit(1)).alias("offers")))
           .groupBy(F.col("folded").alias("fed_name")).agg(F.sum("offers").alias("offers")))
    known = stage(_folded(site_names.select("name").distinct()).select(F.col("folded").alias("site_name")).distinct(),
                  "site-names")
    unknown = stage(fed.join(known, F.col("fed_name") == F.col("site_name"), "left_anti"), "unknown-names")
    # Spark would judge the index by the size of the names alone, and broadcast far more than that.
    pairs = _shortened(unknown, "fed_name", "i").join(_shortened(known, "site_name", "j").hint("merge"), "rest")
    first = F.least("i", "j")

    def part(start: Column, length) -> Column:
        return F.substring("fed_name", start, length)

    swapped = F.concat(part(F.lit(1), first - 1), part(first + 1, F.lit(1)), part(first, F.lit(1)),
                       part(first + 2, F.length("fed_name")))
    slip = (F.levenshtein("fed_name", "site_name", 1) == 1) | (
        (first > 0) & (F.abs(F.col("i") - F.col("j")) == 1) & (swapped == F.col("site_name")))
    return pairs.filter(slip).select("fed_name", "site_name", "offers").distinct()


def rank_unit_prices(products: DataFrame) -> DataFrame:
    """Rank products by price per kilogram, litre or piece, within category and unit.

    ``products`` has category_ord, id, name and price_min. The last size in the name counts;
    products without one, or of size 0, are left out. Equal prices rank by id.
    """
    number = F.element_at(F.regexp_extract_all("name", F.lit(SIZE_PATTERN), 1), -1)
    unit = F.lower(F.element_at(F.regexp_extract_all("name", F.lit(SIZE_PATTERN), 2), -1))
    sized = (products.filter(F.col("name").rlike(SIZE_PATTERN))
             .withColumn("_size", F.translate(number, ",", ".").cast("decimal(9,3)")).withColumn("_unit", unit)
             .filter(F.col("_size") > 0))
    small = F.col("_unit").isin("g", "ml")
    price = F.round(F.col("price_min") / F.when(small, F.col("_size") / 1000).otherwise(F.col("_size")), 6)
    priced = sized.select(
        "category_ord", F.when(F.col("_unit") == "g", "kg").when(F.col("_unit") == "ml", "l").otherwise(F.col("_unit")).alias("unit"),
        "id", "name", price.cast("decimal(38,6)").alias("unit_price"))
    return (rank_within(priced, ["category_ord", "unit"], ["unit_price", "id"], "rank")
            .select("category_ord", "unit", F.col("rank").cast("long").alias("rank"), "id", "name", "unit_price"))
