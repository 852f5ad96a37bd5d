"""Product table constraints applied before writing: name length, unique names, ids.

The product table holds ``name VARCHAR(255) UNIQUE`` and a serial id. A Parquet table
enforces neither, so the rules run here as DataFrame steps:

* a name longer than 255 characters is refused, unless the excess is all trailing
  ASCII spaces, which are cut (``name_too_long``);
* the first row with a name, in load order, wins; later ones are refused
  (``duplicate_name``). Names compare exactly: case, accents and Unicode form matter;
* kept rows get consecutive ids in load order.

Uniqueness keeps the winner of each name with a ``min_by`` aggregation, which Spark
pre-aggregates on the map side, so a name carried by a third of all rows still
reaches the shuffle as one row per task. Losers are found with an anti join on the
unique load-order key, which has no hot key.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfscan.operators.ordering import number_in_order

NAME_LIMIT = 255
NAME_TOO_LONG = "name_too_long"
DUPLICATE_NAME = "duplicate_name"


class LoadResult(NamedTuple):
    kept: DataFrame      # input columns plus ``stored_name``
    rejects: DataFrame   # input columns plus ``status``


class LoadStopped(RuntimeError):
    """The first refused row ended a load run under the stop policy."""

    def __init__(self, row):
        self.row = row
        super().__init__(f"load stopped at the first refused row: {row}")


def name_too_long(name: Column) -> Column:
    """Longer than the limit after removing trailing ASCII spaces; NULL is never too long."""
    return F.coalesce(F.length(F.rtrim(name)) > NAME_LIMIT, F.lit(False))


def stored_name(name: Column) -> Column:
    """The name as the table stores it: its first 255 characters."""
    return F.substring(name, 1, NAME_LIMIT)


def enforce_constraints(rows: DataFrame, order_cols: Sequence[str], name: str = "name",
                        existing_names: DataFrame | None = None) -> LoadResult:
    """Split ``rows`` into those the table accepts and those it refuses, in load order.

    ``order_cols`` is the unique load-order key. ``existing_names`` (one column,
    ``name``) lists names already in the target; rows carrying them are refused too.
    NULL names are always accepted and never clash.
    """
    cols = rows.columns
    marked = (rows.withColumn("_too_long", name_too_long(F.col(name)))
              .withColumn("stored_name", F.when(~F.col("_too_long"), stored_name(F.col(name)))))
    too_long = marked.filter("_too_long").drop("_too_long", "stored_name") \
        .withColumn("status", F.lit(NAME_TOO_LONG))
    fitting = marked.filter(~F.col("_too_long")).drop("_too_long")
    named = fitting.filter(F.col("stored_name").isNotNull())
    row = F.struct(*[F.col(c) for c in [*cols, "stored_name"]])
    winners = (named.groupBy("stored_name")
               .agg(F.min_by(row, F.struct(*order_cols)).alias("_row"))
               .select("_row.*"))
    if existing_names is not None:
        taken = existing_names.select(F.col("name").alias("stored_name")).filter("stored_name IS NOT NULL")
        winners = winners.join(taken, "stored_name", "left_anti")
    kept = winners.unionByName(fitting.filter(F.col("stored_name").isNull()))
    duplicates = (named.join(winners.select(*order_cols), list(order_cols), "left_anti")
                  .drop("stored_name").withColumn("status", F.lit(DUPLICATE_NAME)))
    return LoadResult(kept, too_long.unionByName(duplicates))


def stop_at_first_violation(kept: DataFrame, violations: DataFrame, order_cols: Sequence[str]):
    """Keep the rows that come before the first violation in load order (all if none).

    Returns the kept rows and the first violation itself (a row, or None), which the
    caller reports. The violation is fetched once, by an ordered take of one row, and
    its key becomes a literal bound of the filter.
    """
    first = first_violation(violations, order_cols)
    if first is None:
        return kept, None
    return kept.filter(F.struct(*order_cols) < _key_of(first, kept, order_cols)), first


def _key_of(row: Row, like: DataFrame, order_cols: Sequence[str]) -> Column:
    return F.struct(*[F.lit(row[c]).cast(like.schema[c].dataType).alias(c) for c in order_cols])


def rows_at(rows: DataFrame, row: Row | None, order_cols: Sequence[str]) -> DataFrame:
    """The rows with the key of ``row``; none if it is None."""
    if row is None:
        return rows.limit(0)
    return rows.filter(F.struct(*order_cols) == _key_of(row, rows, order_cols))


def first_violation(violations: DataFrame, order_cols: Sequence[str]):
    """The first refused row in load order, fetched as one row, or None."""
    return violations.orderBy(*order_cols).limit(1).first()


def assign_ids(kept: DataFrame, order_cols: Sequence[str], start: int | Column = 1) -> DataFrame:
    """Consecutive ids from ``start`` in load order, without a single-task window."""
    return number_in_order(kept, order_cols, "id", start)


def product_rows(with_ids: DataFrame) -> DataFrame:
    """The four stored columns: the id, the stored name and the exact bounds."""
    return with_ids.select("id", F.col("stored_name").alias("name"), "price_min", "price_max")
