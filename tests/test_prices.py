"""Price labels: tokens, Argentine number format and the status of each card."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfscan.functions import prices

NBSP = "\u00a0"

# (price label, status, min, max); every row has a non-empty name.
LABELS = [
    ("$ 1.234,50 a $ 2.000,00", "ok", "1234.50", "2000.00"),
    ("$850,99", "ok", "850.99", "850.99"),
    ("$ 1 234,5", "ok", "1234.5", "1234.5"),
    ("$ 900 - $ 100", "ok", "900", "100"),
    ("$12.50", "ok", "1250", "1250"),
    ("$1,234.56", "ok", "1.23456", "1.23456"),
    ("$ 100 2 unidades", "ok", "1002", "1002"),
    ("$10, $20", "ok", "10", "20"),
    ("$ 10\n$ 20", "ok", "10", "20"),
    (f"${NBSP}12,5", "ok", "12.5", "12.5"),
    ("-$5", "ok", "5", "5"),
    ("$1,01", "ok", "1.01", "1.01"),
    ("$1,00", "price_too_low", None, None),
    ("$,5", "price_too_low", None, None),
    ("$0,99 a $50", "price_too_low", None, None),
    ("$50 a $1", "price_too_low", None, None),
    ("$1,00000000000000001", "price_too_low", None, None),
    ("$0,5 a $1,2,3", "price_too_low", None, None),
    ("$5 a $1,2,3", "malformed_price", None, None),
    ("$1,2,3 a $0,5", "malformed_price", None, None),
    ("$10,50, $20", "malformed_price", None, None),
    ("$ consultar", "malformed_price", None, None),
    ("$ -5", "malformed_price", None, None),
    (f"$1{NBSP}234", "malformed_price", None, None),
    ("$10\n20", "malformed_price", None, None),
    ("$-5", "no_price", None, None),
    ("1.234,50", "no_price", None, None),
    (" ", "no_price", None, None),
    ("$2 $3 $4", "too_many_prices", None, None),
    ("$2 $3 $1,2,3", "too_many_prices", None, None),
    ("", "empty_field", None, None),
    (None, "missing_field", None, None),
    ("$" + "9" * 21, "price_overflow", None, None),
    ("$١٢", "malformed_price", None, None),
]


def _status(spark, rows):
    df = spark.createDataFrame(rows, "name string, price_text string")
    return prices.with_card_status(df).collect()


def test_price_labels(spark):
    got = _status(spark, [("Arroz", label) for label, *_ in LABELS])
    for row, (label, status, low, high) in zip(got, LABELS):
        assert row.status == status, label
        assert row.price_min == (Decimal(low) if low else None), label
        assert row.price_max == (Decimal(high) if high else None), label


def test_name_cases(spark):
    got = _status(spark, [("", "$5"), (None, "$5"), (None, None), ("", None), ("  ", "$5")])
    assert [r.status for r in got] == ["empty_field", "missing_field", "missing_field",
                                       "missing_field", "ok"]


def test_decimal_comma_to_point(spark):
    df = spark.createDataFrame([("12,5",), ("12.5",), ("1.234,5",), (None,)], "t string")
    got = [r[0] for r in df.select(prices.decimal_comma_to_point(F.col("t"))).collect()]
    assert got == ["12.5", "12.5", "1.234.5", None]


def test_tokens_and_normalisation(spark):
    df = spark.createDataFrame([("$ 1.234,50 a $ 2.000,00",), ("$ ",), ("$$5",)], "p string")
    rows = df.select(prices.price_tokens(F.col("p")).alias("t")) \
        .select("t", prices.normalized_tokens(F.col("t")).alias("n")).collect()
    assert rows[0].t == [" 1.234,50 ", " 2.000,00"] and rows[0].n == ["1234.50", "2000.00"]
    assert rows[1].t == [" "] and rows[1].n == [""]
    assert rows[2].t == ["5"]


def _label(value: Decimal) -> str:
    """An Argentine label: dots between thousands, a comma before the decimals."""
    whole, _, frac = f"{value:.2f}".partition(".")
    groups = []
    while len(whole) > 3:
        whole, groups = whole[:-3], [whole[-3:]] + groups
    return "$ " + ".".join([whole] + groups) + "," + frac


@settings(max_examples=40, deadline=None)
@given(st.lists(st.decimals(min_value=Decimal("1.01"), max_value=Decimal("99999999999"), places=2),
                min_size=1, max_size=2))
def test_format_then_parse_round_trips(spark, values):
    label = " a ".join(_label(v) for v in values)
    (row,) = _status(spark, [("x", label)])
    assert row.status == "ok"
    assert row.price_min == values[0] and row.price_max == values[-1]


@pytest.mark.parametrize("tokens,kind", [(0, "none"), (1, "single"), (2, "range"), (3, "many")])
def test_price_kind(spark, tokens, kind):
    label = " ".join(["$5"] * tokens) or "sin precio"
    df = spark.createDataFrame([(label,)], "p string")
    assert df.select(prices.price_kind(prices.price_tokens(F.col("p")))).first()[0] == kind
