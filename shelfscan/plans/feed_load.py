"""Jobs over the offer feed: offers sent straight to the loader, and the stored table.

Each function takes the session and a folder of tables. Loads write a product table
and the refused rows in a fresh folder under the shared scratch folder, and return
the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.operators import feed, loading, reports
from shelfscan.settings import fresh_folder, temporary_stages
from shelfscan import schemas
from shelfscan.sinks.product_table import ProductTable, SnapshotTable
from shelfscan.sources import tables


def load_feed(spark: SparkSession, offer_feed: DataFrame, table_root: str, rejects_path: str,
              stop: bool = False) -> ProductTable:
    """Load fed offers into a fresh product table, creating it when absent.

    Under ``stop`` the rows before the first refused one are written, then the refused
    row is reported as ``LoadStopped``.
    """
    table = ProductTable(spark, table_root)
    table.create_if_absent()
    with temporary_stages(spark):
        plan = feed.plan_feed_load(offer_feed, stop=stop)
        SnapshotTable(spark, rejects_path, schemas.FEED_REJECTS).replace(plan.rejects)
        table.replace(loading.product_rows(plan.kept))
    if stop and plan.first_violation is not None:
        raise loading.LoadStopped(plan.first_violation)
    return table


def append_feed(spark: SparkSession, offer_feed: DataFrame, table_root: str, rejects_path: str) -> ProductTable:
    """Append fed offers to an existing table, skipping names it already holds."""
    table = ProductTable(spark, table_root)
    table.create_if_absent()
    current = table.read()
    start = current.select(F.coalesce(F.max("id"), F.lit(0)) + 1).scalar()
    with temporary_stages(spark):
        plan = feed.plan_feed_load(offer_feed, existing_names=current.select("name"), start=start)
        SnapshotTable(spark, rejects_path, schemas.FEED_REJECTS).replace(plan.rejects)
        table.append(loading.product_rows(plan.kept))
    return table


def _load(spark: SparkSession, tables_dir: str, stop: bool):
    out = fresh_folder(spark, "feed-load")
    try:
        table = load_feed(spark, tables.offer_feed(spark, tables_dir), f"{out}/products",
                          f"{out}/rejects", stop)
    except loading.LoadStopped:
        if not stop:
            raise
        table = ProductTable(spark, f"{out}/products")
    return table, f"{out}/rejects"


def load_offer_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, False)[0].read()


def load_offer_feed_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, True)[0].read()


def offer_feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, rejects = _load(spark, tables_dir, False)
    return SnapshotTable(spark, rejects, schemas.FEED_REJECTS).read()


def feed_decimal_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_decimal_points(tables.offer_feed(spark, tables_dir))


def feed_name_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_name_length(tables.offer_feed(spark, tables_dir))


def feed_duplicate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_duplicate_names(tables.offer_feed(spark, tables_dir))


def feed_stop_violation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fed row a stop-policy load reports as its error (no row when it completes)."""
    return feed.first_refused_row(tables.offer_feed(spark, tables_dir))


def late_feed_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fed rows that arrived after rows sent later than them, and by how much."""
    return feed.late_feed_arrivals(tables.offer_feed(spark, tables_dir))


def stored_products_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stored_products_check(tables.stored_products(spark, tables_dir))


# Reference SQL (DuckDB) for the feed load, used by the tests.
_BOUND = r"regexp_replace(replace({c}, ',', '.'), '^[\p{{Z}}\t\n\x0B\f\r\x{{85}}]+|[\p{{Z}}\t\n\x0B\f\r\x{{85}}]+$', '', 'g')"
_SIGNED = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
# Feed rows with their first reason for refusal (NULL when the table accepts them).
FEED_RULES_SQL = f"""
rows AS (SELECT DISTINCT feed_seq, name, price_min, price_max FROM offer_feed),
b AS (SELECT *, {_BOUND.format(c='price_min')} AS lo, {_BOUND.format(c='price_max')} AS hi FROM rows),
checked AS (
  SELECT *, TRY_CAST(lo AS DECIMAL(38,18)) AS dec_min, TRY_CAST(hi AS DECIMAL(38,18)) AS dec_max,
    CASE WHEN NOT coalesce(regexp_full_match(lo, '{_SIGNED}') AND regexp_full_match(hi, '{_SIGNED}'), false)
           THEN 'invalid_price'
         WHEN TRY_CAST(lo AS DECIMAL(38,18)) IS NULL OR TRY_CAST(hi AS DECIMAL(38,18)) IS NULL
           THEN 'price_overflow'
         WHEN length(rtrim(name, ' ')) > 255 THEN 'name_too_long' END AS early
  FROM b),
ranked AS (
  SELECT *, substr(name, 1, 255) AS stored,
    CASE WHEN name IS NULL THEN 1
         ELSE row_number() OVER (PARTITION BY substr(name, 1, 255) ORDER BY feed_seq) END AS k
  FROM checked WHERE early IS NULL),
judged AS (
  SELECT feed_seq, name, price_min, price_max, early AS status, NULL AS stored, NULL AS dec_min, NULL AS dec_max
  FROM checked WHERE early IS NOT NULL
  UNION ALL
  SELECT feed_seq, name, price_min, price_max, CASE WHEN k > 1 THEN 'duplicate_name' END, stored, dec_min, dec_max
  FROM ranked)
"""

LOAD_OFFER_FEED_SQL = f"""
WITH {FEED_RULES_SQL}
SELECT row_number() OVER (ORDER BY feed_seq) AS id, stored AS name,
       CAST(dec_min AS DECIMAL(38,18)) AS price_min, CAST(dec_max AS DECIMAL(38,18)) AS price_max
FROM judged WHERE status IS NULL
"""

LOAD_OFFER_FEED_STOP_SQL = f"""
WITH {FEED_RULES_SQL}, first_refused AS (SELECT min(feed_seq) AS s FROM judged WHERE status IS NOT NULL)
SELECT row_number() OVER (ORDER BY feed_seq) AS id, stored AS name,
       CAST(dec_min AS DECIMAL(38,18)) AS price_min, CAST(dec_max AS DECIMAL(38,18)) AS price_max
FROM judged, first_refused WHERE status IS NULL AND (first_refused.s IS NULL OR feed_seq < first_refused.s)
"""

OFFER_FEED_REJECTS_SQL = f"""
WITH {FEED_RULES_SQL}
SELECT feed_seq, name, price_min, price_max, status FROM judged WHERE status IS NOT NULL
"""

FEED_STOP_VIOLATION_SQL = f"""
WITH {FEED_RULES_SQL}
SELECT feed_seq, name, price_min, price_max, status FROM judged WHERE status IS NOT NULL
ORDER BY feed_seq LIMIT 1
"""

FEED_DECIMAL_POINTS_SQL = """
SELECT feed_seq, replace(price_min, ',', '.') AS price_min, replace(price_max, ',', '.') AS price_max
FROM (SELECT DISTINCT feed_seq, name, price_min, price_max FROM offer_feed)
"""

FEED_NAME_LENGTH_SQL = """
SELECT feed_seq, CASE WHEN coalesce(length(rtrim(name, ' ')) > 255, false) THEN NULL
                      ELSE substr(name, 1, 255) END AS stored_name,
       coalesce(length(rtrim(name, ' ')) > 255, false) AS too_long
FROM (SELECT DISTINCT feed_seq, name, price_min, price_max FROM offer_feed)
"""

FEED_DUPLICATE_NAMES_SQL = """
SELECT name, count(*) AS rows, min(feed_seq) AS first_feed_seq
FROM (SELECT DISTINCT feed_seq, name, price_min, price_max FROM offer_feed WHERE name IS NOT NULL)
GROUP BY name HAVING count(*) >= 2
"""

STORED_PRODUCTS_CHECK_SQL = """
SELECT id, 'duplicate_id' AS rule FROM stored_products
WHERE id IN (SELECT id FROM stored_products GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT id, 'duplicate_name' FROM stored_products
WHERE name IN (SELECT name FROM stored_products WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)
UNION ALL
SELECT id, 'name_too_long' FROM stored_products WHERE length(name) > 255
"""

LATE_FEED_ARRIVALS_SQL = """
WITH d AS (SELECT feed_seq, min(received_at) AS received_at FROM offer_feed GROUP BY feed_seq),
w AS (SELECT *, min(received_at) OVER (ORDER BY feed_seq
                                       ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_min FROM d)
SELECT feed_seq, received_at, epoch_us(received_at) - epoch_us(later_min) AS delay_us
FROM w WHERE later_min < received_at
"""
