"""Repeated crawls of the site: which run a card belongs to, and what changed between runs.

A run is a stretch of captures without a long pause. Times are cut into slots as long as that
pause. No pause fits inside a slot, so all its captures belong to one run, and the runs follow
from one row per slot: some 1,500 a year, whatever the number of cards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.functions import prices
from shelfscan.operators.categories import select_categories
from shelfscan.operators.ordering import last_known
from shelfscan.operators.pages import utc_day
from shelfscan.settings import broadcast_if_small, stage

# A new run begins after a longer pause between captures.
PAUSE_MICROS = 6 * 3_600_000_000

# The size of a daily summary, in values. Ranks read from one are off by 0.1 % at most, which
# leaves room below the 1 % that reports promise.
SUMMARY_VALUES = 4096
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def _slot(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / PAUSE_MICROS)


def run_slots(cards: DataFrame) -> DataFrame:
    """slot, run, started_at: the run of every slot that has captures; runs count from 1."""
    slots = cards.groupBy(_slot(F.col("captured_at")).alias("slot")).agg(
        F.min("captured_at").alias("_first"), F.max("captured_at").alias("_last"))
    in_order = Window.orderBy("slot")
    pause = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_order))
    runs = (slots.withColumn("_starts", F.coalesce((pause > PAUSE_MICROS).cast("int"), F.lit(1)))
            .withColumn("run", F.sum("_starts").over(in_order).cast("int")))
    return runs.select("slot", "run", F.min("_first").over(Window.partitionBy("run")).alias("started_at"))


def with_run(cards: DataFrame, slots: DataFrame) -> DataFrame:
    """Add ``run`` to every card, from ``run_slots``."""
    numbered = cards.withColumn("slot", _slot(F.col("captured_at")))
    return numbered.join(broadcast_if_small(slots.select("slot", "run")), "slot").drop("slot")


def crawl_offers(crawl_cards: DataFrame, categories: DataFrame) -> DataFrame:
    """Accepted cards of the listed categories, exact repeats once, with their price bounds."""
    cards = select_categories(crawl_cards, categories).distinct()
    return prices.with_card_status(cards).filter(F.col("status") == prices.OK).drop("status", "price_text")


def run_changes(crawl_cards: DataFrame, categories: DataFrame) -> DataFrame:
    """Products added, removed or changed in price since the category's run before.

    A product is a name within a category; its first card in a run counts. The run before is the
    latest earlier one in which the category has any offer.
    """
    slots = stage(run_slots(crawl_cards), "crawl-runs")
    bounds = F.struct("price_min", "price_max")
    first = F.min_by(bounds, F.struct("captured_at", "capture_seq", "card_pos"))
    offered = stage(with_run(crawl_offers(crawl_cards, categories), slots)
                    .groupBy("category_ord", "run", "name").agg(first.alias("new")), "run-offers")
    # One row for each category and run.
    following = F.lead("run").over(Window.partitionBy("category_ord").orderBy("run"))
    runs = offered.select("category_ord", "run").distinct().withColumn("next_run", following)
    old = (offered.join(broadcast_if_small(runs), ["category_ord", "run"]).filter("next_run IS NOT NULL")
           .select("category_ord", F.col("next_run").alias("run"), "name", F.col("new").alias("old")))
    later = broadcast_if_small(runs.filter("next_run IS NOT NULL").select("category_ord", F.col("next_run").alias("run")))
    new = offered.join(later, ["category_ord", "run"])
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (new.join(old, ["category_ord", "run", "name"], "full_outer")
            .filter(~F.col("old").eqNullSafe(F.col("new")))
            .select("category_ord", "run", "name", change.alias("change"),
                    F.col("old.price_min").alias("old_min"), F.col("old.price_max").alias("old_max"),
                    F.col("new.price_min").alias("new_min"), F.col("new.price_max").alias("new_max")))


def incomplete_runs(crawl_cards: DataFrame, categories: DataFrame) -> DataFrame:
    """Runs in which a listed category has fewer than half as many cards as usual, or none.

    ``usual`` is the middle of the category's counts over all runs, the lower of the two for an
    even number of runs.
    """
    slots = stage(run_slots(crawl_cards), "crawl-runs")
    counts = (with_run(select_categories(crawl_cards, categories).distinct(), slots)
              .groupBy("category_ord", "run").agg(F.count(F.lit(1)).alias("cards")))
    last_run = slots.agg(F.max("run")).first()[0] or 0
    # From here on there is one row for each category and run.
    runs = slots.select("run", "started_at").distinct()
    every = (categories.select("category_ord", "category", F.explode(F.sequence(F.lit(0), F.lit(last_run))).alias("run"))
             .join(runs, "run").join(counts, ["category_ord", "run"], "left")
             .withColumn("cards", F.coalesce("cards", F.lit(0)).cast("long")))
    ordered = F.array_sort(F.collect_list("cards"))
    usual = every.groupBy("category_ord").agg(
        F.element_at(ordered, F.floor((F.count(F.lit(1)) + 1) / 2).cast("int")).alias("usual"))
    return (every.join(usual, "category_ord").filter(2 * F.col("cards") < F.col("usual"))
            .select("run", "started_at", "category_ord", "category", "cards", "usual"))


def prices_at_arrival(fed: DataFrame, site: DataFrame) -> DataFrame:
    """Every fed offer with the site's latest price for the same name when it arrived.

    ``fed`` holds priced feed offers, ``site`` the offers of crawls. Both are put in time order
    per name, and each fed offer takes the last site offer before it, however old.
    """
    name = ["name", F.lit(None).cast("long").alias("feed_seq")]
    first = F.min_by(F.struct(F.col("captured_at").alias("seen_at"), "price_min", "price_max"),
                     F.struct("capture_seq", "card_pos"))
    seen = (site.groupBy("name", "captured_at").agg(first.alias("site"))
            .select(*name, F.col("captured_at").alias("_time"), "site", F.lit(None).cast("decimal(38,18)").alias("fed_min"),
                    F.lit(None).cast("decimal(38,18)").alias("fed_max")))
    sent = fed.select("name", "feed_seq", F.col("received_at").alias("_time"),
                      F.lit(None).cast(seen.schema["site"].dataType).alias("site"),
                      F.col("price_min").alias("fed_min"), F.col("price_max").alias("fed_max"))
    # A card captured at the very moment counts; it has no feed_seq and so sorts first.
    known = last_known(seen.unionByName(sent), ["name"], ["_time", "feed_seq"], F.col("site"), "_site")
    at = F.when(F.col("name").isNotNull(), F.col("_site"))
    return known.filter("feed_seq IS NOT NULL").select(
        "feed_seq", "name", "fed_min", "fed_max", at["seen_at"].alias("seen_at"), at["price_min"].alias("site_min"),
        at["price_max"].alias("site_max"),
        (F.col("fed_min").cast("double") / at["price_min"].cast("double")).alias("ratio"))


def daily_price_summaries(offers: DataFrame, values: int = SUMMARY_VALUES) -> DataFrame:
    """category_ord, day, offers, summary: a quantile sketch of each category's day.

    Summaries can be merged, so any span of days is answered without its offers.
    """
    return offers.groupBy("category_ord", utc_day("captured_at").alias("day")).agg(
        F.count(F.lit(1)).alias("offers"),
        F.kll_sketch_agg_double(F.col("price_min").cast("double"), values).alias("summary"))


def span_quantiles(summaries: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Usual prices over the ``spans`` of days that end with each day of ``summaries``.

    Reads only the stored daily summaries. Every day goes to each span that it is part of.
    """
    ends = summaries.select("category_ord", F.col("day").alias("last_day")).distinct()
    span = F.explode(F.array(*map(F.lit, spans))).alias("span_days")
    reached = (summaries.select("*", span)
               .withColumn("last_day", F.explode(F.sequence("day", F.date_add("day", F.col("span_days") - 1))))
               .join(ends, ["category_ord", "last_day"]))
    merged = reached.groupBy("category_ord", "last_day", "span_days").agg(
        F.sum("offers").alias("offers"), F.kll_merge_agg_double("summary").alias("_summary"))
    return merged.select("category_ord", "last_day", "span_days", "offers",
                         *[F.kll_sketch_get_quantile_double("_summary", F.lit(q)).alias(name)
                           for name, q in QUANTILES.items()])
