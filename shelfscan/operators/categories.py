"""Selecting the listed categories and their crawl order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.settings import broadcast_if_small

# The categories crawled by default, in crawl order (not alphabetical).
DEFAULT_CATEGORIES = [
    (1, "Almacén"),
    (2, "Alimentos congelados"),
    (3, "Bebidas sin alcohol"),
    (4, "Frescos"),
]

# Largest number of listed labels that is also written into the scan as an IN filter.
SCAN_FILTER_LIMIT = 1_000


def select_categories(df: DataFrame, categories: DataFrame, label: str = "category") -> DataFrame:
    """Keep rows whose ``label`` equals a listed category exactly, adding ``category_ord``.

    Labels compare byte for byte: case, accents, Unicode normal form and white space
    all matter, so near-misses of a listed label are dropped. When the list is short
    (at most ``SCAN_FILTER_LIMIT`` labels, which the check reads at most one label
    past), the labels also become an ``IN`` filter that Spark pushes into the Parquet
    scan: row groups, and folders of a table partitioned by category, holding only
    other labels are skipped before any page is read. The list itself is joined
    by broadcast, after the same size check.
    """
    listed = categories.select("category_ord", categories["category"].alias(label))
    labels = [r[0] for r in listed.select(label).limit(SCAN_FILTER_LIMIT + 1).collect()]
    if len(labels) <= SCAN_FILTER_LIMIT:
        wanted = sorted({x for x in labels if x is not None})
        return df.filter(F.col(label).isin(wanted)).join(F.broadcast(listed), label, "inner")
    return df.join(broadcast_if_small(listed), label, "inner")
