"""The category of products that arrive without one, learned from the names on the site.

A product that the site shows takes the label that most of its cards carry. Any other one
takes the label that its words speak for most (naive Bayes over the different names of the
site, so that a product shown a million times teaches no more than one shown once). Labels
that are not listed all mean "no category", and are learned as one label, NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.functions.names import fold_name
from shelfscan.settings import broadcast_if_small

# What a word counts for with a label whose names never hold it, in names.
UNSEEN_NAMES = 0.1

# Scores are whole millionths of a logarithm, so that the order of summing never matters.
_UNITS = 1_000_000

# One name in so many is kept out of learning when the accuracy is measured.
TEST_SHARE = 10


def _units(value: Column) -> Column:
    return F.round(F.log(value) * _UNITS).cast("long")


def labelled_products(cards: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per folded name on the site: product, category, labels.

    ``category`` is the listed label that most of its cards carry, NULL for an unlisted one. Of
    equally frequent ones a listed label comes first, then the first in order. ``labels`` counts
    its different labels, listed or not. Cards without a name are left out.
    """
    counted = (cards.filter("name IS NOT NULL").groupBy("name", F.col("category").alias("label"))
               .agg(F.count(F.lit(1)).alias("cards")).withColumn("product", fold_name(F.col("name")))
               .groupBy("product", "label").agg(F.sum("cards").alias("cards")))
    listed = broadcast_if_small(categories.select(F.col("category").alias("label"), "category").distinct())
    by_category = (counted.join(listed, "label", "left").groupBy("product", "category")
                   .agg(F.sum("cards").alias("cards"), F.count(F.lit(1)).alias("labels")))
    first = F.min(F.struct(-F.col("cards"), F.col("category").isNull(), "category"))
    return (by_category.groupBy("product").agg(first.alias("first"), F.sum("labels").alias("labels"))
            .select("product", "first.category", "labels"))


def _words(products: DataFrame) -> DataFrame:
    """``products`` with one row for each different word of letters in the name."""
    words = F.array_distinct(F.regexp_extract_all("product", F.lit(r"\p{L}+"), F.lit(0)))
    return products.withColumn("word", F.explode(words))


def guess_categories(products: DataFrame, labelled: DataFrame) -> DataFrame:
    """The likeliest category for each different ``product``, by the words of ``labelled``.

    Returns product and category, without products that share no word with ``labelled``.
    """
    totals = labelled.groupBy("category").agg(F.count(F.lit(1)).alias("names"))
    # What a word adds to a label that it occurs with, over one that it never occurs with.
    gain = _units((F.col("names") + UNSEEN_NAMES) / UNSEEN_NAMES)
    model = (_words(labelled).groupBy("word", "category").agg(F.count(F.lit(1)).alias("names"))
             .groupBy("word").agg(F.collect_list(F.struct("category", gain.alias("gain"))).alias("gains")))
    # The model has one row a word. If it is too long to broadcast, Spark splits the common words.
    known = (_words(products.select("product")).join(broadcast_if_small(model), "word").groupBy("product")
             .agg(F.count(F.lit(1)).alias("words"), F.flatten(F.collect_list("gains")).alias("gains")))
    summed = (known.select("product", "words", F.inline("gains")).groupBy("product", "category")
              .agg(F.max("words").alias("words"), F.sum("gain").alias("gain")))
    unseen = _units(F.lit(UNSEEN_NAMES) / (F.col("names") + 2 * UNSEEN_NAMES))
    labels = broadcast_if_small(totals.select(
        F.col("category").alias("label"), _units(F.col("names")).alias("start"), unseen.alias("unseen")))
    score = F.col("start") + F.col("words") * F.col("unseen") + F.col("gain")
    best = F.min(F.struct(-score, F.col("category").isNull(), "category"))
    return (summed.join(labels, F.col("category").eqNullSafe(F.col("label"))).groupBy("product")
            .agg(best.alias("best")).select("product", "best.category"))


def categorise_names(names: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row per different ``name``: name and category.

    Names that differ only in case, accents or padding get the same one. ``category`` is NULL
    for products of an unlisted label and for names without any word that the site uses.
    ``names`` is read twice.
    """
    products = names.select("name", "product")
    unknown = products.select("product").distinct().join(labelled, "product", "left_anti")
    found = labelled.select("product", "category").union(guess_categories(unknown, labelled))
    return products.join(found, "product", "left").select("name", "category")


def category_accuracy(labelled: DataFrame) -> DataFrame:
    """How well words tell the category: a tenth of the products is kept out of learning.

    Only products that the site shows under a single label are tested. Returns category,
    products and right_products for every category with tested ones, NULL for no category.
    """
    kept_out = F.pmod(F.xxhash64("product"), F.lit(TEST_SHARE)) == 0
    tested = labelled.filter(kept_out & (F.col("labels") == 1)).select("product", "category")
    guessed = guess_categories(tested, labelled.filter(~kept_out)).select(
        F.col("product"), F.col("category").alias("guess"))
    right = F.col("category").eqNullSafe(F.col("guess"))
    return (tested.join(guessed, "product", "left").groupBy("category")
            .agg(F.count(F.lit(1)).alias("products"), F.count_if(right).alias("right_products")))
