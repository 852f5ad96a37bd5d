"""Table constraints at load time: name length, unique names, ids, stop at first refusal."""

from __future__ import annotations

from decimal import Decimal

import pytest

from shelfscan.operators import loading

KEY = ["category_ord", "page_no", "card_pos"]


def offers(spark, names):
    rows = [(1, 1, i, n, Decimal("10"), Decimal("20")) for i, n in enumerate(names)]
    return spark.createDataFrame(
        rows, "category_ord int, page_no int, card_pos int, name string, "
              "price_min decimal(38,18), price_max decimal(38,18)")


def load(spark, names, stop=False):
    result = loading.enforce_constraints(offers(spark, names), KEY)
    kept = result.kept
    if stop:
        kept, _ = loading.stop_at_first_violation(kept, result.rejects, KEY)
    products = loading.product_rows(loading.assign_ids(kept, KEY)).orderBy("id").collect()
    return [(r.id, r.name) for r in products], sorted(r.status for r in result.rejects.collect())


@pytest.mark.parametrize("names,quarantine,stop", [
    (["A", "B", "C"], [(1, "A"), (2, "B"), (3, "C")], [(1, "A"), (2, "B"), (3, "C")]),
    (["A", "B", "A", "C"], [(1, "A"), (2, "B"), (3, "C")], [(1, "A"), (2, "B")]),
    (["A", "a", "Á"], [(1, "A"), (2, "a"), (3, "Á")], [(1, "A"), (2, "a"), (3, "Á")]),
    (["A", "x" * 256, "B"], [(1, "A"), (2, "B")], [(1, "A")]),
    ([], [], []),
])
def test_constraint_cases(spark, names, quarantine, stop):
    assert load(spark, names)[0] == quarantine
    assert load(spark, names, stop=True)[0] == stop


def test_first_violation_is_reported(spark):
    result = loading.enforce_constraints(offers(spark, ["A", "x" * 256, "B", "A"]), KEY)
    _, first = loading.stop_at_first_violation(result.kept, result.rejects, KEY)
    assert (first.card_pos, first.status) == (1, "name_too_long")
    clean = loading.enforce_constraints(offers(spark, ["A", "B"]), KEY)
    assert loading.stop_at_first_violation(clean.kept, clean.rejects, KEY)[1] is None


def test_reject_reasons(spark):
    assert load(spark, ["A", "B", "A", "x" * 256])[1] == ["duplicate_name", "name_too_long"]


def test_trailing_spaces_are_cut(spark):
    (row,), _ = load(spark, ["ñ" * 255 + "  "])
    assert row == (1, "ñ" * 255)


def test_names_cut_to_the_limit_clash(spark):
    products, rejects = load(spark, ["y" * 255 + " ", "y" * 255 + "   "])
    assert products == [(1, "y" * 255)] and rejects == ["duplicate_name"]


def test_existing_names_are_refused(spark):
    existing = spark.createDataFrame([("B",), (None,)], "name string")
    result = loading.enforce_constraints(offers(spark, ["A", "B", "C"]), KEY, existing_names=existing)
    products = loading.product_rows(loading.assign_ids(result.kept, KEY, start=41)).orderBy("id").collect()
    assert [(r.id, r.name) for r in products] == [(41, "A"), (42, "C")]
