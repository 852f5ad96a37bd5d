"""Reports on prices over time and sources, against SQL or plain calculations."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from statistics import median_low

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import duck_rows, spark_rows
from shelfscan import schemas
from shelfscan.functions.names import fold_name, folded_name
from shelfscan.functions.prices import exceeds_times
from shelfscan.operators import catalogue, crawl_runs
from shelfscan.operators.feed import priced_offers
from shelfscan.operators.ordering import last_known, middle_value
from shelfscan.plans import listing, price_reports
from shelfscan.sources import tables
from shelfscan.streaming.jobs import file_stream
from shelfscan.streaming.price_history import keep_price_history

CASES = [
    (price_reports.misread_price_offers, price_reports.MISREAD_PRICE_OFFERS_SQL),
    (price_reports.product_price_history, price_reports.PRODUCT_PRICE_HISTORY_SQL),
    (price_reports.category_price_index, price_reports.CATEGORY_PRICE_INDEX_SQL),
    (price_reports.crawl_run_changes, price_reports.CRAWL_RUN_CHANGES_SQL),
    (price_reports.incomplete_crawl_runs, price_reports.INCOMPLETE_CRAWL_RUNS_SQL),
    (price_reports.feed_site_prices, price_reports.FEED_SITE_PRICES_SQL),
    (price_reports.stream_price_history, price_reports.STREAM_PRICE_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    tables_dir = f"{data_root}/{folder}"
    expected = duck_rows(sql, tables_dir)
    assert spark_rows(query(spark, tables_dir)) == expected
    assert expected or folder == "odd"


def test_factor_is_compared_exactly(spark):
    most = Decimal("99999999999999999999.999999999999999999")
    pairs = [(Decimal("5"), Decimal("1")), (Decimal("5.000000000000000001"), Decimal("1")), (most, most / 5),
             (most, Decimal("19999999999999999999.999999999999999999")), (Decimal("1"), most),
             (Decimal("6.1"), Decimal("1.22")), (Decimal("6.1"), Decimal("1.219999999999999999"))]
    frame = spark.createDataFrame(pairs, "a decimal(38,18), b decimal(38,18)")
    rows = frame.select("a", "b", exceeds_times(F.col("a"), 5, F.col("b")).alias("more")).collect()
    units = [[int(f"{price:f}".replace(".", "")) for price in row[:2]] for row in rows]  # all have 18 places
    assert [row.more for row in rows] == [a > 5 * b for a, b in units]


def test_middle_and_last_known_of_a_common_group(spark):
    """One group holds most rows, so it spans many partitions."""
    rows = [("common", n * 7919 % 1000, None if n % 5 else n) for n in range(3000)] + [("rare", 2, None), ("rare", 1, 9)]
    frame = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "i int, name string, v int, w int")
    middles = {r["name"]: r["middle"] for r in middle_value(frame, ["name"], "v").collect()}
    assert middles == {"common": median_low([v for _, v, _ in rows[:3000]]), "rare": 1}
    for own in (True, False):
        got = {r.i: r.known for r in last_known(frame, ["name"], ["i"], F.col("w"), "known", own).collect()}
        last, expected = {}, {}
        for i, (name, _, w) in enumerate(rows):
            before = last.get(name)
            if w is not None:
                last[name] = w
            expected[i] = last.get(name) if own else before
        assert got == expected


def test_folded_names(spark):
    names = ["  Café con LECHE\n", "café con leche", None, "", " \t", "Ñandú  1 L", "ẛ̣x"]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "name string").select(fold_name(F.col("name"))).collect()]
    assert got == ["cafe con leche", "cafe con leche", None, "", "", "nandu 1 l", "ſx"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalogue(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    sources = [listing.extract_offers(spark, tables_dir), priced_offers(tables.offer_feed(spark, tables_dir)),
               tables.stored_products(spark, tables_dir)]
    spellings, prices = defaultdict(set), defaultdict(lambda: ([], [], []))
    for number, source in enumerate(sources):
        for name, price in source.filter("name IS NOT NULL").select("name", "price_min").collect():
            spellings[folded_name(name)].add(name)
            prices[folded_name(name)][number].append(price)
    expected = {(product, len(names), *(median_low(found) if found else None for found in prices[product]))
                for product, names in spellings.items()}
    assert {tuple(row) for row in price_reports.unify_product_catalog(spark, tables_dir).collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_misspelled_names(spark, data_root, folder):
    """Every pair is compared here; the job meets only those that share a shortened name."""
    tables_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    con.create_function("folded", folded_name, ["VARCHAR"], "VARCHAR")
    read = f"read_parquet('{tables_dir}/{{}}.parquet')"
    expected = con.execute(f"""
        WITH site AS (SELECT DISTINCT folded(name) AS site_name
                      FROM (SELECT DISTINCT name FROM {read.format('card_texts')}
                            UNION SELECT name FROM {read.format('crawl_cards')}) WHERE name IS NOT NULL),
        fed AS (SELECT folded(name) AS fed_name, count(*) AS offers
                FROM (SELECT DISTINCT * FROM {read.format('offer_feed')}) WHERE name IS NOT NULL GROUP BY ALL)
        SELECT fed_name, site_name, offers FROM fed ANTI JOIN site ON fed_name = site_name JOIN site
          ON regexp_replace(fed_name, '[^0-9]', '', 'g') = regexp_replace(site_name, '[^0-9]', '', 'g')
         AND abs(length(fed_name) - length(site_name)) <= 1 AND damerau_levenshtein(fed_name, site_name) = 1
        WHERE fed_name <> '' AND site_name <> ''""").fetchall()
    assert sorted(map(tuple, price_reports.misspelled_feed_names(spark, tables_dir).collect())) == sorted(expected)


def test_slips_of_one_character(spark):
    """Made-up names with one slip each, and pairs that only look close."""
    site = spark.createDataFrame([("leche 1 l",), ("pan",), ("te",), ("aab",), ("ñu",), (None,), ("a1b",)], "name string")
    sent = ["lehce 1 l", "leche 2 l", "leche 1l", "pan", "pna", "apn", "nap", "paan", "t", "", None, "abab", "uñ", "ab1", "te"]
    feed = spark.createDataFrame([(n, name, "2", "2") for n, name in enumerate(sent)],
                                 "feed_seq long, name string, price_min string, price_max string")
    got = {(r.fed_name, r.site_name) for r in catalogue.misspelled_names(feed, site).collect()}
    assert got == {("lehce 1 l", "leche 1 l"), ("leche 1l", "leche 1 l"), ("pna", "pan"), ("apn", "pan"), ("paan", "pan"),
                   ("t", "te"), ("abab", "aab"), ("un", "nu"), ("ab1", "a1b")}


def test_span_quantiles_keep_their_rank(spark, sf001):
    offers = price_reports._crawl_offers(spark, sf001).select(
        "category_ord", F.to_date("captured_at").alias("day"), F.col("price_min").cast("double").alias("price")).toPandas()
    rows = price_reports.price_span_quantiles(spark, sf001).collect()
    assert len(rows) == 3 * len(offers[["category_ord", "day"]].drop_duplicates())
    for row in rows:
        covered = offers[(offers.category_ord == row.category_ord) & (offers.day <= row.last_day)
                         & (offers.day > row.last_day - timedelta(days=row.span_days))].price
        assert row.offers == len(covered)
        for q, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert (covered == value).any()
            assert (covered < value).sum() <= (q + 0.01) * len(covered)
            assert (covered <= value).sum() >= (q - 0.01) * len(covered)


def _card(day: float, price: str, seq: int, name: str = "pan") -> tuple:
    return "Frescos", seq, 0, name, price, datetime(2026, 3, 2) + timedelta(days=day)


def test_late_cards_correct_stored_periods(spark, tmp_path):
    """A made-up product's cards arrive out of order, over three runs of the stream."""
    categories = spark.createDataFrame([(4, "Frescos")], schemas.CATEGORIES)
    arrivals = [[_card(0, "$ 10", 1), _card(3, "$ 10", 4), _card(3, "$ 12", 9)], [_card(1.5, "$ 20", 3), _card(0, "$ 10", 1)],
                [_card(1.2, "$ 20", 2), _card(5, "$ 10", 5), _card(3, "$ 11", 0), _card(1, "nada", 6)]]
    expected = [[(0, None, 10)], [(0, 1.5, 10), (1.5, 3, 20), (3, None, 10)],
                [(0, 1.2, 10), (1.2, 3, 20), (3, 5, 11), (5, None, 10)]]
    at = lambda day: None if day is None else datetime(2026, 3, 2) + timedelta(days=day)
    for cards, periods in zip(arrivals, expected):
        spark.createDataFrame(cards, schemas.CRAWL_CARDS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/cards")
        stream = file_stream(spark, f"{tmp_path}/cards", schemas.CRAWL_CARDS, files_per_batch=1)
        table = keep_price_history(stream, categories, f"{tmp_path}/prices", f"{tmp_path}/checkpoint")
        got = sorted((r.valid_from, r.valid_to, int(r.price_min)) for r in table.periods().collect())
        assert got == [(at(a), at(b), price) for a, b, price in periods]


def test_runs_are_split_by_long_pauses(spark):
    start = datetime(2026, 3, 2, 5, 59)
    hours = [0, 5.9, 11.9, 17.9, 23.9 + 1 / 3600, 40, 40.5]
    cards = spark.createDataFrame([(start + timedelta(hours=h),) for h in hours], "captured_at timestamp")
    got = crawl_runs.with_run(cards, crawl_runs.run_slots(cards)).orderBy("captured_at").collect()
    assert [row.run for row in got] == [1, 1, 1, 1, 2, 3, 3]


def test_unit_prices(spark):
    names = {1: "Leche 1,5 l", 2: "Leche 500ML", 3: "Arroz 1 kg 3 u", 4: "Pan", 5: "Pan 0 g", 6: "Te 1234567 g", 7: "Yerba x2.500 g",
             8: "Agua 2 l", 9: "Huevos 12 unidades", 10: "Miel 250 g."}
    products = spark.createDataFrame([(4, n, name, Decimal(300)) for n, name in names.items()],
                                     "category_ord int, id long, name string, price_min decimal(38,18)")
    got = {(r.id, r.unit, r["rank"], float(r.unit_price)) for r in catalogue.rank_unit_prices(products).collect()}
    assert got == {(8, "l", 1, 150.0), (1, "l", 2, 200.0), (2, "l", 3, 600.0), (3, "u", 1, 100.0), (10, "kg", 1, 1200.0)}


@pytest.mark.parametrize("query", [q for q, _ in CASES] + [
    price_reports.unify_product_catalog, price_reports.misspelled_feed_names, price_reports.price_span_quantiles,
    price_reports.unit_price_ranking], ids=lambda q: q.__name__)
def test_empty_tables(spark, sf001, tmp_path, query):
    for name in ("card_texts", "crawl_cards", "offer_feed", "stored_products", "listing_pages"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{sf001}/categories.parquet").write.parquet(f"{tmp_path}/categories.parquet")
    assert query(spark, str(tmp_path)).collect() == []
