"""Connected components of a link table, by alternating large and small stars.

Every round replaces the links by stars around smaller ids: first each id's larger
neighbours, then its smaller ones, are linked to the smallest id around. The rounds end
when the links no longer change; each id then has one link, to the smallest id it can
reach. Minimums are combined before the shuffle, and an id with very many links is
joined, not gathered, so that Spark can split it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.settings import StagedTables


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.filter("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id that has a link to another one.

    ``links`` has two columns of ids of one type, in any order and with repeats.
    ``component_id`` is the smallest id that can be reached. Ids without a link to
    another id are left out. Links with a null id are ignored.
    """
    tables = StagedTables(links.sparkSession)
    a, b = (F.col(f"`{name}`") for name in links.columns[:2])
    ordered = links.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    current = tables.stage(ordered, "links")
    seen = _fingerprint(current)
    while True:
        changed = tables.stage(_small_star(_large_star(current)), "links")
        now = _fingerprint(changed)
        tables.free(current)
        current = changed
        if now == seen:
            return current.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        seen = now
