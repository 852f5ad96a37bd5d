"""The product table: create, clear, replace, append, and what a failed write leaves."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfscan.settings import fresh_folder
from shelfscan.sinks.product_table import ProductTable


def rows(spark, ids):
    return spark.createDataFrame([(i, f"p{i}", Decimal(i), Decimal(i)) for i in ids],
                                 "id bigint, name string, price_min decimal(38,18), price_max decimal(38,18)")


def ids(table):
    return sorted(r.id for r in table.read().collect())


def test_create_clear_replace_append(spark):
    table = ProductTable(spark, fresh_folder(spark, "table-test"))
    assert not table.exists()
    table.create_if_absent()
    assert ids(table) == [] and table.read().schema == ProductTable.schema
    table.replace(rows(spark, [1, 2]))
    table.create_if_absent()
    assert ids(table) == [1, 2]
    table.append(rows(spark, [3]))
    assert ids(table) == [1, 2, 3]
    table.clear()
    assert ids(table) == [] and table.read().schema == ProductTable.schema
    table.append(rows(spark, [4]))
    assert ids(table) == [4]


def test_failed_replace_leaves_previous_table(spark):
    table = ProductTable(spark, fresh_folder(spark, "table-test"))
    table.replace(rows(spark, [1, 2, 3]))
    failing = rows(spark, range(10, 50)).withColumn(
        "id", F.when(F.col("id") == 30, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        table.replace(failing)
    assert ids(table) == [1, 2, 3]
    table.replace(rows(spark, [7]))
    assert ids(table) == [7]


def test_reading_a_missing_table_fails(spark):
    with pytest.raises(FileNotFoundError):
        ProductTable(spark, fresh_folder(spark, "absent")).read()


def test_only_the_last_replacements_stay_on_request(spark):
    root = fresh_folder(spark, "kept-snapshots")
    ProductTable(spark, root).clear()  # another writer's snapshot is never removed
    table = ProductTable(spark, root, keep=2)
    for number in range(5):
        table.replace(spark.createDataFrame([(number, "x", None, None)], table.schema))
        assert table.read().first().id == number
    assert len(table._entries()) == 3
