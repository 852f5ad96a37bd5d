"""Page-level steps over stored listing pages: parse, number, cut off, report.

The HTML is parsed exactly once per stored row, right after the scan (and after the
category filter when only listed categories matter), and ``html`` is dropped there:
no later shuffle carries page markup. Parsed pages are small: the card texts and the
Next link's class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.functions import prices
from shelfscan.functions.markup import parse_listing_page
from shelfscan.operators.cards import kept_pages
from shelfscan.operators.ordering import late_rows, rank_within

PAGE_COLUMNS = ["category", "capture_seq", "captured_at", "cards", "next_class"]

EMPTY_PAGE = "empty_page"
NEXT_MISSING = "next_missing"
NEXT_DISABLED = "next_disabled"
CAPTURE_ENDED = "capture_ended"
CARD_ERROR = "card_error"


def spread_for_python(df: DataFrame) -> DataFrame:
    """Give every core a share of a small input before Python work runs on it.

    A large input already arrives in many more splits than there are cores, and is
    left alone. A small one (one file, one row group) would run its Python step in
    a single task; it is spread round-robin over the cores, which moves little data.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def parse_pages(pages: DataFrame, spread: bool = True) -> DataFrame:
    """One row per distinct stored page: its cards and Next class instead of its markup.

    Exact repeats of a page parse to identical rows and are combined by a hash
    aggregation on the map side, so the shuffle carries each page once per task.
    ``spread=False`` is for input that has already been spread over the cores
    (checking the split count of a scan is cheaper than planning a join for it).
    """
    keep = [c for c in pages.columns if c != "html"]
    source = spread_for_python(pages) if spread else pages
    parsed = source.select(*keep, parse_listing_page(F.col("html")).alias("_page"))
    return parsed.select(*keep, "_page.cards", "_page.next_class").distinct()


def has_next(next_class) -> F.Column:
    """A Next link exists and its own class does not contain ``disabled``."""
    return F.coalesce(~next_class.contains("disabled"), F.lit(False))


def page_cards(parsed: DataFrame) -> DataFrame:
    """One row per card of every page, numbered from 0 in document order."""
    return (parsed.select("category", "capture_seq", F.posexplode("cards").alias("card_pos", "card"))
            .select("category", "capture_seq", F.col("card_pos").cast("int").alias("card_pos"),
                    "card.name", "card.price_text"))


def page_next_links(parsed: DataFrame) -> DataFrame:
    return parsed.select("category", "capture_seq", "next_class",
                         has_next(F.col("next_class")).alias("has_next"))


def cards_per_page(parsed: DataFrame) -> DataFrame:
    return parsed.select("category", "capture_seq", F.size("cards").cast("int").alias("cards"))


def with_terminal(parsed: DataFrame) -> DataFrame:
    """A page ends its category when it has no card or no usable Next link."""
    return parsed.withColumn(
        "terminal", (F.size("cards") == 0) | ~has_next(F.col("next_class")))


def number_pages(listed: DataFrame) -> DataFrame:
    """Add ``page_no``: rank of ``capture_seq`` within the category, from 1, no gaps."""
    return rank_within(listed, ["category_ord"], "capture_seq", "page_no")


def pagination_cutoff(listed: DataFrame) -> DataFrame:
    """Pages of each listed category up to and including its first terminal page."""
    return kept_pages(with_terminal(listed))


def end_reason(cards_col: str = "cards") -> F.Column:
    """Why the crawl could not go past a page, the first that applies."""
    return (F.when(F.size(cards_col) == 0, EMPTY_PAGE)
            .when(F.col("next_class").isNull(), NEXT_MISSING)
            .when(~has_next(F.col("next_class")), NEXT_DISABLED)
            .otherwise(CAPTURE_ENDED))


def category_progress(kept: DataFrame) -> DataFrame:
    """Per category, the last kept page and why the crawl ended there."""
    return (kept.withColumn("_reason", end_reason())
            .groupBy("category_ord", "category")
            .agg(F.max("page_no").alias("last_page"),
                 F.max_by("_reason", "page_no").alias("end_reason"))
            .select("category_ord", "category", F.col("last_page").cast("int"), "end_reason"))


def category_progress_stop(kept: DataFrame, cards: DataFrame) -> DataFrame:
    """As ``category_progress``, but a kept page holding a fatal card ends the category."""
    fatal_pages = (cards.filter(prices.is_fatal(F.col("status")))
                   .groupBy("category_ord").agg(F.min("page_no").alias("_fatal_page")))
    progress = category_progress(kept)
    return (progress.join(fatal_pages, "category_ord", "left")
            .select("category_ord", "category",
                    F.coalesce("_fatal_page", "last_page").cast("int").alias("last_page"),
                    F.when(F.col("_fatal_page").isNotNull(), F.lit(CARD_ERROR))
                    .otherwise(F.col("end_reason")).alias("end_reason")))


def kept_page_cards(kept: DataFrame) -> DataFrame:
    """Cards of kept pages with crawl key and status."""
    cards = (kept.select("category_ord", "category", "page_no",
                         F.posexplode("cards").alias("card_pos", "card"))
             .select("category_ord", "category", "page_no",
                     F.col("card_pos").cast("int").alias("card_pos"), "card.name", "card.price_text"))
    return prices.with_card_status(cards)


def repeated_page_captures(pages: DataFrame) -> DataFrame:
    """Capture counters stored more than once, and whether the copies are identical.

    Copies are compared through a SHA-256 fingerprint of all their columns, so the
    aggregation shuffles 32 bytes per page and task instead of the markup. Times enter
    it in microseconds, which JSON would cut off.
    """
    values = [F.unix_micros(name).alias(name) if kind == "timestamp" else F.col(name) for name, kind in pages.dtypes]
    fingerprint = F.sha2(F.to_json(F.struct(*values)), 256)
    return (pages.groupBy("capture_seq")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("category").alias("category"),
                 (F.min(fingerprint) == F.max(fingerprint)).alias("identical"))
            .filter(F.col("copies") > 1)
            .select("capture_seq", "category", "copies", "identical"))


def late_page_captures(pages: DataFrame) -> DataFrame:
    """Pages stored later than some page captured after them in the same category label."""
    distinct = pages.select("category", "capture_seq", "captured_at").distinct()
    return late_rows(distinct, ["category"], "capture_seq", "captured_at")


def late_card_captures(card_texts: DataFrame) -> DataFrame:
    """Exported pages stored later than some page exported after them in the same label.

    A page is one ``capture_seq``; its time is the earliest ``captured_at`` of its
    cards (all cards of a page carry the same one), combined on the map side so the
    shuffle carries one row per page and task.
    """
    per_page = (card_texts.groupBy("category", "capture_seq")
                .agg(F.min("captured_at").alias("captured_at")))
    return late_rows(per_page, ["category"], "capture_seq", "captured_at")


def utc_day(ts: str) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / micros_per_day).cast("int"))


def pages_per_day(parsed: DataFrame) -> DataFrame:
    """Pages, cards and empty pages per category label and UTC capture day."""
    n = F.size("cards")
    return (parsed.groupBy("category", utc_day("captured_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("pages"), F.sum(n).cast("bigint").alias("cards"),
                 F.count_if(n == 0).alias("empty")))
