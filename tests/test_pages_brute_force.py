"""Page jobs against a plain-Python walk through the same rules, page by page.

The markup reader itself is shared (it is the per-row helper); everything after it
(category selection, page numbers, cut-offs, card status, stop rules, name rules,
ids, counts) is recomputed here without Spark.
"""

from __future__ import annotations

import decimal
import os
import re
from collections import defaultdict

import duckdb
import pytest

from conftest import rows_of, spark_rows
from shelfscan.functions.markup import read_listing_page
from shelfscan.plans import listing
from shelfscan.settings import scratch_root

TOKEN = re.compile(r"\$([\d\s,.]+)")
NUMBER = re.compile(r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\Z")
EXACT = decimal.Context(prec=80, rounding=decimal.ROUND_HALF_UP)
STEP = decimal.Decimal(1).scaleb(-18)
FATAL = {"missing_field", "malformed_price"}


def card_status(name, price):
    if name is None or price is None:
        return "missing_field", None, None
    if name == "" or price == "":
        return "empty_field", None, None
    tokens = [t.replace(" ", "").replace(".", "").replace(",", ".").strip() for t in TOKEN.findall(price)]
    if not tokens:
        return "no_price", None, None
    if len(tokens) >= 3:
        return "too_many_prices", None, None
    for token in tokens:
        if not NUMBER.match(token):
            return "malformed_price", None, None
        if float(token) <= 1:
            return "price_too_low", None, None
    bounds = [EXACT.quantize(decimal.Decimal(t), STEP) for t in (tokens[0], tokens[-1])]
    if any(abs(b) >= 10 ** 20 for b in bounds):
        return "price_overflow", None, None
    return "ok", bounds[0], bounds[1]


class Crawl:
    """Everything a refresh computes, in plain Python."""

    def __init__(self, tables_dir: str):
        con = duckdb.connect()
        pages = con.execute(f"SELECT DISTINCT category, capture_seq, html FROM "
                            f"read_parquet('{tables_dir}/listing_pages.parquet')").fetchall()
        self.categories = dict(con.execute(f"SELECT category, category_ord FROM "
                                           f"read_parquet('{tables_dir}/categories.parquet')").fetchall())
        self.parsed = {(c, s): read_listing_page(h) for c, s, h in pages}
        by_category = defaultdict(list)
        for (category, seq), (cards, next_class) in self.parsed.items():
            if category in self.categories:
                by_category[self.categories[category]].append((seq, category, cards, next_class))
        self.kept_pages, self.cards = [], []
        for ordinal, pages_of in sorted(by_category.items()):
            for page_no, (seq, category, cards, next_class) in enumerate(sorted(pages_of), 1):
                terminal = not cards or next_class is None or "disabled" in next_class
                self.kept_pages.append((ordinal, category, page_no, seq, terminal, cards, next_class))
                for pos, (name, price) in enumerate(cards):
                    self.cards.append((ordinal, category, page_no, pos, name, price, *card_status(name, price)))
                if terminal:
                    break

    def load(self, stop: bool):
        cards = self.cards
        if stop:
            fatal = {}
            for c in cards:
                if c[6] in FATAL and c[0] not in fatal:
                    fatal[c[0]] = (c[2], c[3])
            cards = [c for c in cards if c[0] not in fatal or (c[2], c[3]) <= fatal[c[0]]]
        products, rejects, seen = [], [(*c[:6], c[6]) for c in cards if c[6] != "ok"], set()
        for c in cards:
            if c[6] != "ok":
                continue
            name = c[4]
            if len(name.rstrip(" ")) > 255:
                reason = "name_too_long"
            elif name[:255] in seen:
                reason = "duplicate_name"
            else:
                seen.add(name[:255])
                products.append((len(products) + 1, name[:255], c[7], c[8], c[0]))
                continue
            rejects.append((*c[:6], reason))
            if stop:
                break
        return products, rejects


@pytest.fixture(scope="module")
def crawl(odd):
    return Crawl(odd)


def test_refresh_products(spark, crawl, odd):
    products, _ = crawl.load(stop=False)
    assert spark_rows(listing.refresh_products(spark, odd)) == rows_of(p[:4] for p in products)


def test_refresh_products_stop(spark, crawl, odd):
    products, _ = crawl.load(stop=True)
    assert spark_rows(listing.refresh_products_stop(spark, odd)) == rows_of(p[:4] for p in products)


def test_refresh_rejects(spark, crawl, odd):
    _, rejects = crawl.load(stop=False)
    assert spark_rows(listing.refresh_rejects(spark, odd)) == rows_of(rejects)


def test_refresh_stop_rejects(spark, crawl, odd):
    _, rejects = crawl.load(stop=True)
    assert spark_rows(listing.refresh_stop_rejects(spark, odd)) == rows_of(rejects)
    ended_by = [r for r in rejects if r[6] in ("name_too_long", "duplicate_name")]
    assert spark_rows(listing.refresh_stop_violation(spark, odd)) == rows_of(ended_by)


def test_cards_per_page(spark, crawl, odd):
    want = [(category, seq, len(cards)) for (category, seq), (cards, _) in crawl.parsed.items()]
    assert spark_rows(listing.cards_per_page(spark, odd)) == rows_of(want)


def test_committed_refresh_leaves_no_staged_tables(spark, odd):
    def staged() -> set[str]:
        root = scratch_root(spark).removeprefix("file:")
        return {name for name in os.listdir(root) if not name.startswith("refresh-")}

    before = staged()
    listing.refresh_products(spark, odd).collect()
    assert staged() == before


def test_extract_offers_stop(spark, crawl, odd):
    fatal, offers = set(), []
    for c in crawl.cards:
        if c[6] in FATAL:
            fatal.add(c[0])
        elif c[6] == "ok" and c[0] not in fatal:
            offers.append((*c[:6], c[7], c[8]))
    assert spark_rows(listing.extract_offers_stop(spark, odd)) == rows_of(offers)
    assert listing.extract_offer_count(spark, odd).first().offers == len(offers)


def test_pagination_cutoff(spark, crawl, odd):
    want = [(o, c, p, s, t) for o, c, p, s, t, _, _ in crawl.kept_pages]
    assert spark_rows(listing.pagination_cutoff(spark, odd)) == rows_of(want)


def test_page_cards_and_links(spark, crawl, odd):
    cards = [(c, s, i, n, p) for (c, s), (found, _) in crawl.parsed.items() for i, (n, p) in enumerate(found)]
    assert spark_rows(listing.page_cards(spark, odd)) == rows_of(cards)
    links = [(c, s, nx, nx is not None and "disabled" not in nx) for (c, s), (_, nx) in crawl.parsed.items()]
    assert spark_rows(listing.page_next_links(spark, odd)) == rows_of(links)


def test_run_counts(spark, crawl, odd):
    products, rejects = crawl.load(stop=False)
    want = []
    for category, ordinal in crawl.categories.items():
        pages = [p for p in crawl.kept_pages if p[0] == ordinal]
        cards = [c for c in crawl.cards if c[0] == ordinal]
        want.append((ordinal, category, len(pages), len(cards), sum(c[6] == "ok" for c in cards),
                     sum(r[0] == ordinal for r in rejects), sum(p[4] == ordinal for p in products)))
    assert spark_rows(listing.refresh_run_counts(spark, odd)) == rows_of(want)


def test_top_priced_products(spark, crawl, odd):
    products, _ = crawl.load(stop=False)
    want = []
    for ordinal in set(p[4] for p in products):
        ranked = sorted((p for p in products if p[4] == ordinal), key=lambda p: (-p[3], p[0]))[:10]
        want += [(ordinal, rank, p[0], p[1], p[3]) for rank, p in enumerate(ranked, 1)]
    assert spark_rows(listing.top_priced_products(spark, odd)) == rows_of(want)
