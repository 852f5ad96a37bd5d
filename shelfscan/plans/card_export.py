"""Jobs over card texts exported by the lighter capture tool (no markup to parse).

Each function takes the session and the folder holding the ``<name>.parquet`` tables
and returns a DataFrame. Jobs that write (the product table, rejects) put their output
in a fresh folder under the session's shared scratch folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscan.operators import cards as card_ops
from shelfscan.operators import loading, pages, reports
from shelfscan.plans.refresh import QUARANTINE, STOP, plan_load
from shelfscan.schemas import REJECT_COLUMNS, REJECTS
from shelfscan.settings import fresh_folder, stage, temporary_stages
from shelfscan.sinks.product_table import ProductTable, SnapshotTable
from shelfscan.sources import tables


def card_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_ops.card_status(tables.card_texts(spark, tables_dir))


def card_price_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_ops.card_price_tokens(tables.card_texts(spark, tables_dir))


def card_normalized_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_ops.card_normalized_tokens(tables.card_texts(spark, tables_dir))


def card_price_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_ops.card_price_kind(tables.card_texts(spark, tables_dir))


def kept_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards of the listed categories' kept pages, with crawl key and status."""
    return card_ops.exported_cards_of_kept_pages(
        tables.card_texts(spark, tables_dir), tables.categories(spark, tables_dir))


def card_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_ops.offers(kept_cards(spark, tables_dir))


def _card_products(spark: SparkSession, tables_dir: str, on_error: str):
    out = fresh_folder(spark, "card-products")
    rejects = SnapshotTable(spark, f"{out}/rejects", REJECTS)
    table = ProductTable(spark, f"{out}/products")
    with temporary_stages(spark):
        plan = plan_load(kept_cards(spark, tables_dir), on_error)
        rejects.replace(plan.rejects)
        table.replace(loading.product_rows(plan.kept))
    return table, rejects.read()


def card_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product table built from card texts, bad cards and refused names set aside."""
    table, _ = _card_products(spark, tables_dir, QUARANTINE)
    return table.read()


def card_products_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product table under the original stop rules (rows up to the first refusal)."""
    table, _ = _card_products(spark, tables_dir, STOP)
    return table.read()


def card_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, rejects = _card_products(spark, tables_dir, QUARANTINE)
    return rejects.select(*REJECT_COLUMNS)


def first_fatal_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_ops.first_fatal_cards(stage(kept_cards(spark, tables_dir), "rated-cards"))


def reject_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.status_counts(card_status(spark, tables_dir))


def category_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_price_summary(card_offers(spark, tables_dir))


def duplicate_offer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_offer_names(card_offers(spark, tables_dir))


def reversed_price_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reversed_price_ranges(card_offers(spark, tables_dir))


def cross_category_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cross_category_names(card_offers(spark, tables_dir))


def price_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_band_counts(card_offers(spark, tables_dir))


def late_card_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported pages stored later than pages exported after them under the same label."""
    return pages.late_card_captures(tables.card_texts(spark, tables_dir))


def approx_distinct_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_names(card_offers(spark, tables_dir))


def approx_median_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_median_prices(card_offers(spark, tables_dir))


# Reference SQL (DuckDB) for the card status, used by the tests as an independent
# statement of the rules. Unicode white space is \p{Z} plus the ASCII controls.
_WS = r"\p{Z}\t\n\x0B\f\r\x{85}"
_NUMBER = r"[0-9]+(\.[0-9]*)?|\.[0-9]+"
CARD_STATUS_RULES_SQL = rf"""
  SELECT *,
    CASE
      WHEN name IS NULL OR price_text IS NULL THEN 'missing_field'
      WHEN name = '' OR price_text = '' THEN 'empty_field'
      WHEN len(toks) = 0 THEN 'no_price'
      WHEN len(toks) >= 3 THEN 'too_many_prices'
      WHEN NOT regexp_full_match(toks[1], '{_NUMBER}') THEN 'malformed_price'
      WHEN TRY_CAST(toks[1] AS DOUBLE) <= 1 THEN 'price_too_low'
      WHEN len(toks) = 2 AND NOT regexp_full_match(toks[2], '{_NUMBER}') THEN 'malformed_price'
      WHEN len(toks) = 2 AND TRY_CAST(toks[2] AS DOUBLE) <= 1 THEN 'price_too_low'
      WHEN TRY_CAST(toks[1] AS DECIMAL(38,18)) IS NULL
        OR TRY_CAST(toks[len(toks)] AS DECIMAL(38,18)) IS NULL THEN 'price_overflow'
      ELSE 'ok' END AS status
  FROM (
    SELECT *, list_transform(
        regexp_extract_all(price_text, '\$([\p{{Nd}}{_WS},.]+)', 1),
        lambda t: regexp_replace(replace(replace(replace(t, ' ', ''), '.', ''), ',', '.'),
                            '^[{_WS}]+|[{_WS}]+$', '', 'g')) AS toks
    FROM cards)
"""

CARD_STATUS_SQL = f"""
WITH cards AS (SELECT DISTINCT capture_seq, card_pos, category, name, price_text FROM card_texts),
rated AS ({CARD_STATUS_RULES_SQL})
SELECT capture_seq, card_pos, category, status,
  CASE WHEN status = 'ok' THEN TRY_CAST(toks[1] AS DECIMAL(38,18)) END AS price_min,
  CASE WHEN status = 'ok' THEN TRY_CAST(toks[len(toks)] AS DECIMAL(38,18)) END AS price_max
FROM rated
"""

_TOKENS = rf"regexp_extract_all(price_text, '\$([\p{{Nd}}{_WS},.]+)', 1)"
CARD_PRICE_TOKENS_SQL = f"""
SELECT capture_seq, card_pos, {_TOKENS} AS tokens
FROM (SELECT DISTINCT capture_seq, card_pos, price_text FROM card_texts WHERE price_text IS NOT NULL)
"""
CARD_NORMALIZED_TOKENS_SQL = f"""
SELECT capture_seq, card_pos, list_transform({_TOKENS},
    lambda t: regexp_replace(replace(replace(replace(t, ' ', ''), '.', ''), ',', '.'),
                             '^[{_WS}]+|[{_WS}]+$', '', 'g')) AS tokens
FROM (SELECT DISTINCT capture_seq, card_pos, price_text FROM card_texts WHERE price_text IS NOT NULL)
"""
CARD_PRICE_KIND_SQL = f"""
SELECT capture_seq, card_pos,
  CASE len({_TOKENS}) WHEN 0 THEN 'none' WHEN 1 THEN 'single' WHEN 2 THEN 'range' ELSE 'many' END AS kind
FROM (SELECT DISTINCT capture_seq, card_pos, price_text FROM card_texts WHERE price_text IS NOT NULL)
"""

# Cards of the kept pages of the listed categories, with status and bounds.
KEPT_CARDS_SQL = f"""
dedup AS (SELECT DISTINCT category, capture_seq, card_pos, name, price_text, next_class FROM card_texts),
listed AS (SELECT d.*, c.category_ord FROM dedup d JOIN categories c ON d.category = c.category),
pages AS (SELECT category_ord, capture_seq,
                 bool_or(next_class IS NULL OR contains(next_class, 'disabled')) AS terminal
          FROM listed GROUP BY category_ord, capture_seq),
numbered AS (SELECT *, dense_rank() OVER (PARTITION BY category_ord ORDER BY capture_seq) AS page_no FROM pages),
cut AS (SELECT category_ord, min(capture_seq) AS cut FROM pages WHERE terminal GROUP BY category_ord),
kept AS (SELECT n.category_ord, n.capture_seq, n.page_no FROM numbered n LEFT JOIN cut USING (category_ord)
         WHERE cut.cut IS NULL OR n.capture_seq <= cut.cut),
cards AS (SELECT l.*, k.page_no FROM listed l JOIN kept k USING (category_ord, capture_seq)),
rated AS ({CARD_STATUS_RULES_SQL}),
kept_cards AS (
  SELECT category_ord, category, CAST(page_no AS INTEGER) AS page_no, card_pos, name, price_text, status,
    CASE WHEN status = 'ok' THEN TRY_CAST(toks[1] AS DECIMAL(38,18)) END AS price_min,
    CASE WHEN status = 'ok' THEN TRY_CAST(toks[len(toks)] AS DECIMAL(38,18)) END AS price_max
  FROM rated),
offers AS (SELECT category_ord, category, page_no, card_pos, name, price_text, price_min, price_max
           FROM kept_cards WHERE status = 'ok')
"""

CARD_OFFERS_SQL = f"WITH {KEPT_CARDS_SQL} SELECT * FROM offers"

# Table rules over ``offers``: cut names, first of each name, refused rows.
_LOAD_RULES = """
fitting AS (SELECT *, substr(name, 1, 255) AS stored FROM offers WHERE length(rtrim(name, ' ')) <= 255),
ranked AS (SELECT *, row_number() OVER (PARTITION BY stored ORDER BY category_ord, page_no, card_pos) AS k
           FROM fitting),
refused AS (
  SELECT category_ord, category, page_no, card_pos, name, price_text, 'name_too_long' AS status
  FROM offers WHERE length(rtrim(name, ' ')) > 255
  UNION ALL
  SELECT category_ord, category, page_no, card_pos, name, price_text, 'duplicate_name' FROM ranked WHERE k > 1)
"""

CARD_PRODUCTS_SQL = f"""
WITH {KEPT_CARDS_SQL}, {_LOAD_RULES}
SELECT row_number() OVER (ORDER BY category_ord, page_no, card_pos) AS id, stored AS name, price_min, price_max
FROM ranked WHERE k = 1
"""

CARD_REJECTS_SQL = f"""
WITH {KEPT_CARDS_SQL}, {_LOAD_RULES}
SELECT category_ord, category, page_no, card_pos, name, price_text, status FROM kept_cards WHERE status <> 'ok'
UNION ALL SELECT * FROM refused
"""

_FIRST_FATAL = """
fatal AS (
  SELECT category_ord, category, page_no, card_pos, status FROM (
    SELECT *, row_number() OVER (PARTITION BY category_ord ORDER BY page_no, card_pos) AS r
    FROM kept_cards WHERE status IN ('missing_field', 'malformed_price'))
  WHERE r = 1)
"""

CARD_PRODUCTS_STOP_SQL = f"""
WITH {KEPT_CARDS_SQL.replace("offers AS (", "all_offers AS (")}, {_FIRST_FATAL},
offers AS (
  SELECT o.* FROM all_offers o LEFT JOIN fatal f USING (category_ord)
  WHERE f.page_no IS NULL OR o.page_no < f.page_no OR (o.page_no = f.page_no AND o.card_pos < f.card_pos)),
{_LOAD_RULES},
ordered AS (SELECT *, row_number() OVER (ORDER BY category_ord, page_no, card_pos) AS g FROM offers),
first_refused AS (
  SELECT min(o.g) AS g FROM ordered o JOIN refused r USING (category_ord, page_no, card_pos))
SELECT row_number() OVER (ORDER BY r.category_ord, r.page_no, r.card_pos) AS id, r.stored AS name,
       r.price_min, r.price_max
FROM ranked r JOIN ordered o USING (category_ord, page_no, card_pos), first_refused f
WHERE r.k = 1 AND (f.g IS NULL OR o.g < f.g)
"""

FIRST_FATAL_CARDS_SQL = f"""
WITH {KEPT_CARDS_SQL}, {_FIRST_FATAL}
SELECT f.category_ord, f.category, f.page_no, f.card_pos, f.status,
  (SELECT count(*) FROM offers o WHERE o.category_ord = f.category_ord
     AND (o.page_no < f.page_no OR (o.page_no = f.page_no AND o.card_pos < f.card_pos))) AS offers_before,
  (SELECT count(*) FROM offers o WHERE o.category_ord = f.category_ord
     AND (o.page_no > f.page_no OR (o.page_no = f.page_no AND o.card_pos > f.card_pos))) AS offers_after
FROM fatal f
"""

REJECT_STATUS_COUNTS_SQL = f"""
WITH cards AS (SELECT DISTINCT capture_seq, card_pos, category, name, price_text FROM card_texts),
rated AS ({CARD_STATUS_RULES_SQL})
SELECT category, status, count(*) AS cards FROM rated GROUP BY category, status
"""

CATEGORY_PRICE_SUMMARY_SQL = f"""
WITH {KEPT_CARDS_SQL}
SELECT category_ord, category, count(*) AS offers, count(DISTINCT name) AS names,
       min(price_min) AS low, max(price_max) AS high, avg(CAST(price_min AS DOUBLE)) AS mean_min
FROM offers GROUP BY category_ord, category
"""

DUPLICATE_OFFER_NAMES_SQL = f"""
WITH {KEPT_CARDS_SQL},
firsts AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY category_ord, page_no, card_pos) AS r,
                 count(*) OVER (PARTITION BY name) AS n FROM offers)
SELECT f.name, f.n AS offers,
       (SELECT count(DISTINCT o.category_ord) FROM offers o WHERE o.name = f.name) AS categories,
       f.category_ord AS first_category_ord, f.page_no AS first_page_no, f.card_pos AS first_card_pos
FROM firsts f WHERE f.r = 1 AND f.n >= 2
"""

REVERSED_PRICE_RANGES_SQL = f"""
WITH {KEPT_CARDS_SQL}
SELECT category_ord, page_no, card_pos, name, price_min, price_max FROM offers WHERE price_max < price_min
"""

CROSS_CATEGORY_NAMES_SQL = f"""
WITH {KEPT_CARDS_SQL}, d AS (SELECT DISTINCT name, category_ord, category FROM offers)
SELECT name, count(*) AS categories, list(category ORDER BY category_ord) AS category_list
FROM d GROUP BY name HAVING count(*) >= 2
"""

PRICE_BAND_COUNTS_SQL = f"""
WITH {KEPT_CARDS_SQL}
SELECT category_ord, CAST(length(CAST(CAST(floor(price_min) AS HUGEINT) AS VARCHAR)) - 1 AS INTEGER) AS band,
       count(*) AS offers
FROM offers GROUP BY ALL
"""

LATE_CARD_CAPTURES_SQL = """
WITH d AS (SELECT category, capture_seq, min(captured_at) AS captured_at FROM card_texts
           GROUP BY category, capture_seq),
w AS (SELECT *, min(captured_at) OVER (PARTITION BY category ORDER BY capture_seq
                                        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_min FROM d)
SELECT category, capture_seq, captured_at, epoch_us(captured_at) - epoch_us(later_min) AS delay_us
FROM w WHERE later_min < captured_at
"""
