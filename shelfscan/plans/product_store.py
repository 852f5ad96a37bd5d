"""Maintenance of an existing product table: create when absent, clear, check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscan.sinks.product_table import ProductTable


def create_product_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Create the table when absent, leave an existing one alone; return its rows."""
    table = ProductTable(spark, table_root)
    table.create_if_absent()
    return table.read()


def clear_product_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Remove every row, keep the table and its columns; return the (empty) table."""
    table = ProductTable(spark, table_root)
    table.clear()
    return table.read()
