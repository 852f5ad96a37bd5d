"""Pagination cut-offs, stop rules and crawl order over rendered listing pages."""

from __future__ import annotations

import pytest

from shelfscan.functions import prices
from shelfscan.operators import cards as card_ops
from shelfscan.operators import pages
from shelfscan.operators.categories import DEFAULT_CATEGORIES
from shelfscan.plans import refresh

# Made-up captures for the test: (category, capture_seq, next_class, cards as name=price).
CAPTURES = [
    ("Almacén", 10, "", "A=$10; B=$0,5"),
    ("Almacén", 20, "", "C=$30; D=$1,2,3; E=$50"),
    ("Almacén", 30, "disabled", "F=$60"),
    ("Alimentos congelados", 5, "btn-disabled", "G=$70"),
    ("Alimentos congelados", 6, "", "H=$80"),
    ("Bebidas sin alcohol", 1, "", "I=$90"),
    ("Bebidas sin alcohol", 2, "", ""),
    ("Bebidas sin alcohol", 3, "", "J=$100"),
    ("Frescos", 1, None, "K=$110"),
    ("Frescos", 2, "", "L=$120"),
    ("Limpieza", 1, "disabled", "M=$130"),
    ("Almacen", 40, "", "N=$140"),
]


def render(cards: str, next_class: str | None) -> str:
    body = []
    for card in filter(None, (c.strip() for c in cards.split(";"))):
        name, price = card.split("=")
        body.append('<div class="col-md-4 col-xs-12 producto ng-scope">'
                    f'<div class="nombre-producto ng-binding">{name}</div>'
                    f'<div class="precio ng-binding">{price}</div></div>')
    if next_class is not None:
        body.append(f'<ul><li><a aria-label="Next" class="{next_class}">»</a></li></ul>')
    return "<html><body>" + "".join(body) + "</body></html>"


@pytest.fixture(scope="module")
def frames(spark):
    rows = [(c, s, render(cards, n)) for c, s, n, cards in CAPTURES]
    listing = spark.createDataFrame(rows + rows[:2], "category string, capture_seq bigint, html string")
    categories = spark.createDataFrame(DEFAULT_CATEGORIES, "category_ord int, category string")
    return listing, categories


def names(df) -> list[str]:
    return [r.name for r in df.orderBy("category_ord", "page_no", "card_pos").collect()]


def test_offers_under_both_policies(frames):
    listing, categories = frames
    assert names(refresh.extract_offers(listing, categories)) == list("ACEFGIK")
    assert names(refresh.extract_offers(listing, categories, refresh.STOP)) == list("ACGIK")


def test_rejects_under_both_policies(spark, frames):
    listing, categories = frames
    for policy in (refresh.QUARANTINE, refresh.STOP):
        plan = refresh.plan_load(refresh.extract(listing, categories).cards, policy)
        rejects = {(r.name, r.status) for r in plan.rejects.collect()}
        # D ends its category under the stop policy, and is reported like under the other one.
        assert rejects == {("B", "price_too_low"), ("D", "malformed_price")}


def test_stopped_load_reports_only_its_first_refusal(spark):
    cards = spark.createDataFrame(
        [(1, "x", 1, n, name, "$ 5", "ok") for n, name in enumerate(["A", "B", "A", "B"])],
        "category_ord int, category string, page_no int, card_pos int, name string, price_text string, status string")
    cards = prices.with_card_status(cards.drop("status"))
    plan = refresh.plan_load(cards, refresh.STOP)
    assert [(row.card_pos, row.status) for row in plan.rejects.collect()] == [(2, "duplicate_name")]
    assert [row.card_pos for row in plan.kept.orderBy("id").collect()] == [0, 1]


def test_progress_under_stop(frames):
    listing, categories = frames
    extraction = refresh.extract(listing, categories)
    progress = pages.category_progress_stop(extraction.kept_pages, extraction.cards)
    got = [(r.category_ord, r.last_page, r.end_reason) for r in progress.orderBy("category_ord").collect()]
    assert got == [(1, 2, "card_error"), (2, 1, "next_disabled"), (3, 2, "empty_page"), (4, 1, "next_missing")]
    plain = pages.category_progress(extraction.kept_pages)
    got = [(r.category_ord, r.last_page, r.end_reason) for r in plain.orderBy("category_ord").collect()]
    assert got == [(1, 3, "next_disabled"), (2, 1, "next_disabled"), (3, 2, "empty_page"), (4, 1, "next_missing")]


def test_page_numbers_ignore_capture_gaps(spark, frames):
    listing, categories = frames
    parsed = refresh.parsed_listed_pages(listing, categories)
    numbered = pages.number_pages(parsed.select("category_ord", "capture_seq"))
    got = sorted((r.category_ord, r.capture_seq, r.page_no) for r in numbered.collect())
    assert got == [(1, 10, 1), (1, 20, 2), (1, 30, 3), (2, 5, 1), (2, 6, 2),
                   (3, 1, 1), (3, 2, 2), (3, 3, 3), (4, 1, 1), (4, 2, 2)]


def test_first_fatal_cards(frames):
    listing, categories = frames
    cards = refresh.extract(listing, categories).cards
    (row,) = card_ops.first_fatal_cards(cards).collect()
    assert (row.category_ord, row.page_no, row.card_pos, row.status) == (1, 2, 1, "malformed_price")
    assert (row.offers_before, row.offers_after) == (2, 2)
