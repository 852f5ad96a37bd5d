"""Price labels as JVM column expressions: tokens, Argentine number format, card status.

A price label such as ``$ 1.234,50 a $ 2.000,00`` holds one token after each ``$``.
A token is normalised by deleting ASCII spaces and dots (a dot is always a thousands
separator), turning commas into decimal points, and trimming outer white space. All of
it runs as built-in expressions inside whole-stage codegen; no Python is involved.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.schemas import PRICE

# Maximal run of Unicode digits, Unicode white space, commas and dots after a '$'.
TOKEN_PATTERN = r"(?U)\$([\d\s,.]+)"
# Outer white space in the Unicode sense (no-break spaces and newlines included).
OUTER_SPACE_PATTERN = r"(?U)^\s+|\s+$"
# A plain number: ASCII digits, at most one dot, at least one digit.
NUMBER_PATTERN = r"^(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
# A bound sent straight to the loader may also carry a sign.
SIGNED_NUMBER_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"

# A price must be strictly above this value to be accepted.
PRICE_THRESHOLD = 1.0

# Card status values, in the order the rules are tried.
MISSING_FIELD = "missing_field"
EMPTY_FIELD = "empty_field"
NO_PRICE = "no_price"
TOO_MANY_PRICES = "too_many_prices"
MALFORMED_PRICE = "malformed_price"
PRICE_TOO_LOW = "price_too_low"
PRICE_OVERFLOW = "price_overflow"
OK = "ok"

# Statuses that end a category's crawl under the stop policy.
FATAL_STATUSES = (MISSING_FIELD, MALFORMED_PRICE)


def price_tokens(text: Column) -> Column:
    """Raw tokens after each ``$``, in order, unchanged (NULL stays NULL)."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 1)


def normalize_price(token: Column) -> Column:
    """Delete ASCII spaces and dots, turn commas into dots, trim outer white space."""
    return F.regexp_replace(F.translate(token, ",. ", "."), OUTER_SPACE_PATTERN, "")


def normalized_tokens(tokens: Column) -> Column:
    return F.transform(tokens, normalize_price)


def decimal_comma_to_point(text: Column) -> Column:
    """Turn every comma into a dot and leave dots alone: ``1.234,5`` gives ``1.234.5``."""
    return F.translate(text, ",", ".")


def is_plain_number(text: Column) -> Column:
    return text.rlike(NUMBER_PATTERN)


def as_double(text: Column) -> Column:
    return text.try_cast("double")


def as_price(text: Column) -> Column:
    """Exact decimal, rounded half up to 18 places; NULL when it does not fit (10^20 or more)."""
    return text.try_cast(PRICE)


def exceeds_times(price: Column, factor: int, other: Column) -> Column:
    """Whether ``price`` is more than ``factor`` times ``other``, compared exactly.

    A product of two wide decimals would be rounded, so whole units and fractions are
    multiplied apart. Prices must not be negative.
    """
    fraction = factor * (other % 1) - price % 1
    return F.floor(price) - factor * F.floor(other) > F.floor(fraction)


def price_kind(tokens: Column) -> Column:
    """none, single, range or many, from the number of tokens."""
    n = F.size(tokens)
    return (F.when(n == 0, "none").when(n == 1, "single").when(n == 2, "range")
            .otherwise("many"))


def with_card_status(df: DataFrame, name: str = "name", price_text: str = "price_text") -> DataFrame:
    """Add ``status``, ``price_min`` and ``price_max`` for each card.

    The status is the first rule that applies, in the order a reader of the label
    would hit them: an absent element, an empty one, no token, three or more tokens,
    a malformed or too-low first token, then the same for the second token (which is
    never read when the first one already fails), and finally a bound too large for
    ``DECIMAL(38,18)``. Prices are set only for ``ok`` cards; a single price fills
    both bounds, and a range keeps its bounds in label order.
    """
    rated = df.withColumn("_rating", _rating(F.col(name), F.col(price_text)))
    is_ok = F.col("_rating.status") == OK
    return (
        rated.withColumn("status", F.col("_rating.status"))
        .withColumn("price_min", F.when(is_ok, F.col("_rating.low")))
        .withColumn("price_max", F.when(is_ok, F.col("_rating.high")))
        .drop("_rating")
    )


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` names it.

    Spark copies a column's expression wherever a filter names the column. The variable of a
    function over a one-element array keeps the copies down to the variable.
    """
    return F.transform(F.array(value), use)[0]


def _rating(name: Column, price_text: Column) -> Column:
    """Status and both bounds of one card, from a single parse of its label."""

    def read(tokens: Column) -> Column:
        first, second = F.try_element_at(tokens, F.lit(1)), F.try_element_at(tokens, F.lit(2))
        return F.struct(F.size(tokens).alias("n"), first.alias("first"), second.alias("second"),
                        as_price(first).alias("low"), as_price(F.coalesce(second, first)).alias("high"))

    def rate(label: Column) -> Column:
        n, first, second = label["n"], label["first"], label["second"]
        status = (
            F.when(name.isNull() | price_text.isNull(), MISSING_FIELD)
            .when((name == "") | (price_text == ""), EMPTY_FIELD)
            .when(n == 0, NO_PRICE)
            .when(n >= 3, TOO_MANY_PRICES)
            .when(~is_plain_number(first), MALFORMED_PRICE)
            .when(as_double(first) <= PRICE_THRESHOLD, PRICE_TOO_LOW)
            .when((n == 2) & ~is_plain_number(second), MALFORMED_PRICE)
            .when((n == 2) & (as_double(second) <= PRICE_THRESHOLD), PRICE_TOO_LOW)
            .when(label["low"].isNull() | label["high"].isNull(), PRICE_OVERFLOW)
            .otherwise(OK)
        )
        return F.struct(status.alias("status"), label["low"].alias("low"), label["high"].alias("high"))

    return _bound(_bound(normalized_tokens(price_tokens(price_text)), read), rate)


def is_fatal(status: Column) -> Column:
    """Statuses that would have stopped the original crawl of a category."""
    return status.isin(*FATAL_STATUSES)
