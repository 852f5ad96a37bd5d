"""Categories of fed products, against a plain calculation and on held-out products."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from shelfscan.functions.names import folded_name
from shelfscan.operators import product_categories
from shelfscan.plans import price_reports


def plain_categories(cards: list[tuple], listed: set[str], fed: list[str]) -> dict[str, str | None]:
    """Category of each fed name, with sums in plain Python."""
    seen = defaultdict(Counter)
    for name, label in cards:
        if name is not None:
            seen[folded_name(name)][label if label in listed else None] += 1
    labelled = {product: min(counts, key=lambda c: (-counts[c], c is None, c or "")) for product, counts in seen.items()}
    totals, held = Counter(labelled.values()), defaultdict(Counter)
    for product, category in labelled.items():
        for word in set(re.findall(r"[^\W\d_]+", product)):
            held[word][category] += 1

    def guess(product: str) -> str | None:
        words = [held[w] for w in set(re.findall(r"[^\W\d_]+", product)) if w in held]
        scores = {c: math.log(totals[c]) + sum(math.log((w[c] + 0.1) / (totals[c] + 0.2)) for w in words)
                  for c in {c for w in words for c in w}}
        return max(scores, key=scores.get, default=None)

    products = {name: folded_name(name) for name in fed}
    return {name: labelled[p] if p in labelled else guess(p) for name, p in products.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_plain_calculation(spark, data_root, folder):
    def rows(sql):
        return duckdb.sql(sql.replace("{", f"'{data_root}/{folder}/").replace("}", ".parquet'")).fetchall()

    cards = rows("SELECT name, category FROM {card_texts} UNION ALL SELECT name, category FROM {crawl_cards}")
    listed = {category for category, in rows("SELECT category FROM {categories}")}
    fed = [name for name, in rows("SELECT DISTINCT name FROM {offer_feed} WHERE name IS NOT NULL")]
    got = price_reports.categorise_fed_products(spark, f"{data_root}/{folder}").collect()
    assert len(got) == len(fed)
    assert {row.name: row.category for row in got} == plain_categories(cards, listed, fed)


def test_words_tell_the_category_of_products_kept_out(spark, sf001):
    rows = price_reports.product_category_accuracy(spark, sf001).collect()
    products = sum(row.products for row in rows)
    assert products > 300
    assert sum(row.right_products for row in rows) >= 0.95 * products


def test_small_site(spark):
    """Cards and names made up for the test."""
    cards = spark.createDataFrame(
        [("Leche entera 1 l", "Frescos")] * 2 + [("LECHE  ENTERA 1 L", "frescos"), ("Leche en polvo", "Frescos"),
         ("Jabón blanco", "Limpieza"), ("Jabon líquido", "Limpieza"), ("Yogur", "Frescos"), ("Yogur", "Postres"),
         (None, "Frescos"), ("", "Postres")], "name string, category string")
    categories = spark.createDataFrame([(1, "Frescos"), (2, "Postres")], "category_ord int, category string")
    labelled = product_categories.labelled_products(cards, categories)
    fed = [("leche entera 1 l", "leche entera 1 l"), ("Leche larga vida", "leche larga vida"), ("JABÓN", "jabon"),
           ("yogur", "yogur"), ("", ""), ("500", "500"), ("Clavos", "clavos")]
    names = spark.createDataFrame(fed, "name string, product string")
    assert dict(map(tuple, product_categories.categorise_names(names, labelled).collect())) == {
        "leche entera 1 l": "Frescos", "Leche larga vida": "Frescos", "JABÓN": None, "yogur": "Frescos",
        "": "Postres", "500": None, "Clavos": None}
    none = cards.limit(0)
    nothing = product_categories.categorise_names(names, product_categories.labelled_products(none, categories))
    assert {row.category for row in nothing.collect()} == {None}
    assert product_categories.category_accuracy(product_categories.labelled_products(none, categories)).count() == 0
