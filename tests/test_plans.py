"""Physical plans: filters reach the scan, markup is read once and never shuffled after.

The plans are read from ``explain("formatted")``, which lists every node with its
input columns and, for scans, the filters handed to the Parquet reader.
"""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from shelfscan.functions import prices
from shelfscan.operators import loading, pages
from shelfscan.operators.categories import select_categories
from shelfscan.operators.ordering import later_min_within
from shelfscan.schemas import CRAWL_KEY
from shelfscan.sources import tables


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def node_sections(plan: str, node: str) -> list[str]:
    """Detail sections of every node called ``node`` in a formatted plan."""
    sections = re.split(r"\n(?=\(\d+\) )", plan.split("\n\n", 1)[1])
    return [s for s in sections if re.match(rf"\(\d+\) {node}\b", s)]


def test_listed_labels_reach_the_scan(spark, sf001):
    listed = select_categories(tables.listing_pages(spark, sf001).select("category", "html"),
                               tables.categories(spark, sf001))
    scans = node_sections(formatted_plan(listed), "Scan parquet")
    page_scan = next(s for s in scans if "listing_pages" in s)
    assert re.search(r"PushedFilters: \[.*In\(category, \[", page_scan)
    assert "ReadSchema: struct<category:string,html:string>" in page_scan


def test_price_labels_are_parsed_once_in_a_filter(spark, sf001):
    rated = prices.with_card_status(tables.card_texts(spark, sf001))
    for accepted in (rated.filter(F.col("status") == prices.OK), rated.filter(prices.is_fatal(F.col("status")))):
        conditions = node_sections(formatted_plan(accepted), "Filter")
        assert conditions
        assert all(condition.count("regexp_extract_all") <= 2 for condition in conditions)  # its name and its call


def test_markup_is_read_once_and_never_shuffled_after(spark, sf001):
    listed = select_categories(
        tables.listing_pages(spark, sf001).select("category", "capture_seq", "html"),
        tables.categories(spark, sf001))
    plan = formatted_plan(pages.parse_pages(listed))
    python_steps = node_sections(plan, "ArrowEvalPython") + node_sections(plan, "BatchEvalPython")
    assert len(python_steps) == 1
    for exchange in node_sections(plan, "Exchange"):
        if "html#" in exchange:
            # Only the spread of a small input before the parse may carry markup.
            assert "RoundRobinPartitioning" in exchange
    assert "html" not in pages.parse_pages(listed).columns


def test_ids_need_no_single_partition_row_shuffle(spark):
    rows = spark.range(0, 5000).select(
        (F.col("id") % 4).cast("int").alias("category_ord"), (F.col("id") % 97).cast("int").alias("page_no"),
        F.col("id").cast("int").alias("card_pos"), F.concat(F.lit("n"), F.col("id")).alias("stored_name"))
    numbered = loading.assign_ids(rows, CRAWL_KEY)
    for exchange in node_sections(formatted_plan(numbered), "Exchange"):
        if "SinglePartition" in exchange:
            # Only the per-partition counts (one row per range partition) meet in one task.
            assert "stored_name" not in exchange


def test_first_of_each_name_is_combined_before_the_shuffle(spark):
    rows = spark.range(0, 3000).select(
        F.lit(1).alias("category_ord"), F.floor(F.col("id") / 50).cast("int").alias("page_no"),
        (F.col("id") % 50).cast("int").alias("card_pos"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("n"), F.col("id"))).alias("name"))
    kept = loading.enforce_constraints(rows, CRAWL_KEY).kept
    plan = formatted_plan(kept)
    partial = [s for s in node_sections(plan, r"(?:Sort|Hash|ObjectHash)Aggregate")
               if "partial_min_by" in s]
    assert partial, "the winner of each name must be pre-aggregated on the map side"


def test_top_priced_cuts_each_category_before_the_shuffle(spark):
    from shelfscan.plans import refresh
    kept = spark.range(0, 4000).select(
        (F.col("id") % 4).cast("int").alias("category_ord"), "id",
        F.concat(F.lit("n"), F.col("id")).alias("stored_name"),
        (F.col("id") * 3).cast("decimal(38,18)").alias("price_max"))
    result = refresh.RefreshResult(None, kept, None, None, None)
    plan = formatted_plan(refresh.top_priced_products(result))
    limits = node_sections(plan, "WindowGroupLimit")
    assert any("Partial" in s for s in limits)


def test_long_category_lists_fall_back_to_the_join(spark, monkeypatch):
    from shelfscan.operators import categories as category_ops
    rows = spark.createDataFrame(
        [("Frescos", 1), ("Frescos ", 2), ("Bebidas", 3), (None, 4), ("Almacén", 5)],
        "category string, capture_seq bigint")
    listed = spark.createDataFrame([(1, "Almacén"), (2, "Frescos")], "category_ord int, category string")
    short = category_ops.select_categories(rows, listed)
    monkeypatch.setattr(category_ops, "SCAN_FILTER_LIMIT", 1)
    long = category_ops.select_categories(rows, listed)
    assert "In(category" not in formatted_plan(long)
    want = [(1, "Almacén", 5), (2, "Frescos", 1)]
    for df in (short, long):
        got = sorted((r.category_ord, r.category, r.capture_seq) for r in df.collect())
        assert got == want


def test_pages_are_not_read_by_the_thousand(spark, sf001):
    plan = formatted_plan(pages.parse_pages(tables.listing_pages(spark, sf001).select("capture_seq", "html")))
    assert node_sections(plan, "BatchEvalPython") and not node_sections(plan, "ArrowEvalPython")


def test_later_minimum_is_a_running_one(spark):
    rows = spark.range(100).select("id", F.lit(1).alias("g"), (F.col("id") % 7).alias("v"))
    plan = formatted_plan(later_min_within(rows, ["g"], "id", "v", "m")).lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
