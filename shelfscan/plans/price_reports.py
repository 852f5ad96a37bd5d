"""Reports on prices over time and over sources, each taking the session and a folder of tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan import schemas
from shelfscan.functions.names import fold_name
from shelfscan.operators import cards as card_ops
from shelfscan.operators import catalogue, crawl_runs, price_history, product_categories
from shelfscan.operators.feed import priced_offers
from shelfscan.plans import listing
from shelfscan.plans.card_export import CARD_STATUS_RULES_SQL, KEPT_CARDS_SQL
from shelfscan.plans.feed_load import FEED_RULES_SQL
from shelfscan.settings import fresh_folder, stage
from shelfscan.sources import tables
from shelfscan.streaming.jobs import file_stream
from shelfscan.streaming.price_history import keep_price_history

log = logging.getLogger(__name__)


def _exported_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers of the exported cards, with their capture time."""
    cards = card_ops.exported_cards_of_kept_pages(
        tables.card_texts(spark, tables_dir), tables.categories(spark, tables_dir), "captured_at")
    return card_ops.offers(cards, "captured_at")


def _crawl_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl_runs.crawl_offers(tables.crawl_cards(spark, tables_dir), tables.categories(spark, tables_dir))


def misread_price_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported offers priced absurdly against the same name's other offers."""
    offers = card_ops.offers(card_ops.exported_cards_of_kept_pages(
        tables.card_texts(spark, tables_dir), tables.categories(spark, tables_dir)))
    return price_history.misread_offers(offers).select(
        "category_ord", "page_no", "card_pos", "name", "price_text", "price_min", "usual_min")


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods during which each exported product's price stayed the same."""
    return price_history.price_periods(
        price_history.first_of_each_moment(_exported_offers(spark, tables_dir), schemas.CRAWL_KEY))


def category_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A daily chained price index for each listed category."""
    return price_history.category_price_index(_exported_offers(spark, tables_dir))


def unify_product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products by folded name, with their usual price on the site, in the feed and in the table."""
    return catalogue.unify_catalogue(
        listing.extract_offers(spark, tables_dir), priced_offers(tables.offer_feed(spark, tables_dir)),
        tables.stored_products(spark, tables_dir))


def misspelled_feed_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fed names unknown to the site, with site names one typing error away."""
    site = tables.card_texts(spark, tables_dir).select("name").union(tables.crawl_cards(spark, tables_dir).select("name"))
    return catalogue.misspelled_names(tables.offer_feed(spark, tables_dir), site)


def _labelled_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = (tables.card_texts(spark, tables_dir).select("name", "category")
             .union(tables.crawl_cards(spark, tables_dir).select("name", "category")))
    return stage(product_categories.labelled_products(cards, tables.categories(spark, tables_dir)), "labelled-products")


def categorise_fed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listed category of every fed name, by the site's cards; logs how often words tell it rightly."""
    labelled = _labelled_products(spark, tables_dir)
    tested = product_categories.category_accuracy(labelled).agg(F.sum("right_products"), F.sum("products")).first()
    log.info("Right category for %s of %s products kept out of learning", *tested)
    names = tables.offer_feed(spark, tables_dir).filter("name IS NOT NULL").select("name").distinct()
    return product_categories.categorise_names(
        stage(names.withColumn("product", fold_name(F.col("name"))), "fed-names"), labelled)


def product_category_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each category, how many products kept out of learning the words put in it rightly."""
    return product_categories.category_accuracy(_labelled_products(spark, tables_dir))


def feed_site_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fed offer with the site's price for the product when the offer arrived."""
    return crawl_runs.prices_at_arrival(priced_offers(tables.offer_feed(spark, tables_dir)),
                                        _crawl_offers(spark, tables_dir))


def crawl_run_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that came, went or changed price from one crawl run to the next."""
    return crawl_runs.run_changes(tables.crawl_cards(spark, tables_dir), tables.categories(spark, tables_dir))


def incomplete_crawl_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl runs that lost a listed category, or most of it."""
    return crawl_runs.incomplete_runs(tables.crawl_cards(spark, tables_dir), tables.categories(spark, tables_dir))


def price_span_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usual prices over a day, a week and four weeks, from stored daily summaries."""
    return crawl_runs.span_quantiles(
        stage(crawl_runs.daily_price_summaries(_crawl_offers(spark, tables_dir)), "daily-summaries"))


def stream_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price periods kept up to date by a stream of crawled cards, once all have arrived."""
    out = fresh_folder(spark, "stream-price-history")
    cards = file_stream(spark, tables.table_stream_path(tables_dir, "crawl_cards"), schemas.CRAWL_CARDS)
    return keep_price_history(cards, tables.categories(spark, tables_dir), f"{out}/prices", f"{out}/checkpoint").periods()


def unit_price_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refreshed products ranked by price per kilogram, litre or piece."""
    kept = listing.run_refresh(spark, tables_dir).kept
    return catalogue.rank_unit_prices(kept.select("category_ord", "id", F.col("stored_name").alias("name"), "price_min"))


# Reference SQL (DuckDB), used by the tests as independent statements of the same reports.
_DATED_OFFERS = f"""{KEPT_CARDS_SQL},
page_times AS (SELECT category, capture_seq, min(captured_at) AS captured_at FROM card_texts GROUP BY ALL),
dated AS (SELECT o.*, t.captured_at FROM offers o JOIN kept k USING (category_ord, page_no)
          JOIN page_times t ON t.capture_seq = k.capture_seq AND t.category = o.category)"""

# A price in units of its last decimal place, as a whole number that can be multiplied exactly.
_UNITS = "CAST(replace(CAST({} AS VARCHAR), '.', '') AS HUGEINT)"

MISREAD_PRICE_OFFERS_SQL = f"""
WITH {KEPT_CARDS_SQL},
usual AS (SELECT name, list_sort(list(price_min))[(count(*) + 1) // 2] AS usual_min
          FROM offers GROUP BY name HAVING count(*) >= 3)
SELECT category_ord, page_no, card_pos, name, price_text, price_min, usual_min FROM offers JOIN usual USING (name)
WHERE {_UNITS.format('price_min')} > 5 * {_UNITS.format('usual_min')}
   OR 5 * {_UNITS.format('price_min')} < {_UNITS.format('usual_min')}
"""

# Periods of equal prices, from ``seen``: one price for each name and moment.
_PERIODS = """
marked AS (SELECT *, lag(price_min) OVER w IS DISTINCT FROM price_min
                  OR lag(price_max) OVER w IS DISTINCT FROM price_max AS starts
           FROM seen WINDOW w AS (PARTITION BY name ORDER BY captured_at))
SELECT name, captured_at AS valid_from, lead(captured_at) OVER (PARTITION BY name ORDER BY captured_at) AS valid_to,
       price_min, price_max
FROM marked WHERE starts
"""

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH {_DATED_OFFERS},
seen AS (SELECT * FROM dated
         QUALIFY row_number() OVER (PARTITION BY name, captured_at ORDER BY category_ord, page_no, card_pos) = 1),
{_PERIODS}
"""

CATEGORY_PRICE_INDEX_SQL = f"""
WITH {_DATED_OFFERS},
daily AS (SELECT category_ord, category, name, CAST(captured_at AS DATE) AS day,
                 list_sort(list(price_min))[(count(*) + 1) // 2] AS price FROM dated GROUP BY ALL),
days AS (SELECT category_ord, category, day, lag(day) OVER (PARTITION BY category_ord ORDER BY day) AS before
         FROM (SELECT DISTINCT category_ord, category, day FROM daily)),
matched AS (SELECT d.category_ord, d.day, count(*) AS matched,
                   avg(ln(CAST(n.price AS DOUBLE) / CAST(p.price AS DOUBLE))) AS step
            FROM days d JOIN daily n ON n.category_ord = d.category_ord AND n.day = d.day
            JOIN daily p ON p.category_ord = d.category_ord AND p.day = d.before AND p.name = n.name
            WHERE {_UNITS.format('n.price')} <= 5 * {_UNITS.format('p.price')}
              AND {_UNITS.format('p.price')} <= 5 * {_UNITS.format('n.price')}
            GROUP BY ALL)
SELECT category_ord, category, day, coalesce(matched, 0) AS matched, exp(step) AS change,
       100 * exp(coalesce(sum(step) OVER (PARTITION BY category_ord ORDER BY day), 0)) AS price_index
FROM days LEFT JOIN matched USING (category_ord, day)
"""

_CRAWL_OFFERS = f"""
cards AS (SELECT DISTINCT c.category_ord, x.* FROM crawl_cards x JOIN categories c ON c.category = x.category),
rated AS ({CARD_STATUS_RULES_SQL}),
crawled AS (SELECT category_ord, category, capture_seq, card_pos, captured_at, name,
                   CAST(toks[1] AS DECIMAL(38,18)) AS price_min, CAST(toks[len(toks)] AS DECIMAL(38,18)) AS price_max
            FROM rated WHERE status = 'ok')"""

STREAM_PRICE_HISTORY_SQL = f"""
WITH {_CRAWL_OFFERS},
seen AS (SELECT * FROM crawled
         QUALIFY row_number() OVER (PARTITION BY name, captured_at ORDER BY capture_seq, card_pos) = 1),
{_PERIODS}
"""

_RUNS = """
moments AS (SELECT DISTINCT captured_at FROM crawl_cards),
runs AS (SELECT captured_at, CAST(sum(starts) OVER (ORDER BY captured_at) AS INTEGER) AS run
         FROM (SELECT *, CASE WHEN captured_at - lag(captured_at) OVER (ORDER BY captured_at) <= INTERVAL 6 HOUR
                              THEN 0 ELSE 1 END AS starts FROM moments))"""

CRAWL_RUN_CHANGES_SQL = f"""
WITH {_CRAWL_OFFERS}, {_RUNS},
firsts AS (SELECT category_ord, run, name, price_min, price_max FROM crawled JOIN runs USING (captured_at)
           QUALIFY row_number() OVER (PARTITION BY category_ord, run, name
                                      ORDER BY captured_at, capture_seq, card_pos) = 1),
steps AS (SELECT category_ord, run, lag(run) OVER (PARTITION BY category_ord ORDER BY run) AS before
          FROM (SELECT DISTINCT category_ord, run FROM firsts)),
new AS (SELECT f.* FROM firsts f JOIN steps s USING (category_ord, run) WHERE s.before IS NOT NULL),
old AS (SELECT f.category_ord, s.run, f.name, f.price_min, f.price_max
        FROM firsts f JOIN steps s ON s.category_ord = f.category_ord AND s.before = f.run)
SELECT category_ord, run, name,
       CASE WHEN o.price_min IS NULL THEN 'added' WHEN n.price_min IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.price_min AS old_min, o.price_max AS old_max, n.price_min AS new_min, n.price_max AS new_max
FROM new n FULL JOIN old o USING (category_ord, run, name)
WHERE n.price_min IS DISTINCT FROM o.price_min OR n.price_max IS DISTINCT FROM o.price_max
"""

INCOMPLETE_CRAWL_RUNS_SQL = f"""
WITH {_RUNS},
started AS (SELECT run, min(captured_at) AS started_at FROM runs GROUP BY run),
counts AS (SELECT category, run, count(*) AS cards FROM (SELECT DISTINCT * FROM crawl_cards) JOIN runs USING (captured_at)
           GROUP BY ALL),
every AS (SELECT s.run, s.started_at, c.category_ord, c.category, coalesce(n.cards, 0) AS cards
          FROM started s CROSS JOIN categories c LEFT JOIN counts n ON n.category = c.category AND n.run = s.run),
usual AS (SELECT category_ord, list_sort(list(cards))[(count(*) + 1) // 2] AS usual FROM every GROUP BY ALL)
SELECT run, started_at, category_ord, category, cards, usual FROM every JOIN usual USING (category_ord)
WHERE 2 * cards < usual
"""

FEED_SITE_PRICES_SQL = f"""
WITH {_CRAWL_OFFERS}, {FEED_RULES_SQL},
arrivals AS (SELECT feed_seq, min(received_at) AS received_at FROM offer_feed GROUP BY feed_seq),
seen AS (SELECT * FROM crawled
         QUALIFY row_number() OVER (PARTITION BY name, captured_at ORDER BY capture_seq, card_pos) = 1),
fed AS (SELECT * FROM checked JOIN arrivals USING (feed_seq) WHERE early IS NULL OR early = 'name_too_long')
SELECT f.feed_seq, f.name, f.dec_min AS fed_min, f.dec_max AS fed_max, s.captured_at AS seen_at,
       s.price_min AS site_min, s.price_max AS site_max,
       CAST(f.dec_min AS DOUBLE) / CAST(s.price_min AS DOUBLE) AS ratio
FROM fed f ASOF LEFT JOIN seen s ON f.name = s.name AND f.received_at >= s.captured_at
"""
