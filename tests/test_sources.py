"""Declared-schema scans and the HTML capture folder reader."""

from __future__ import annotations

import urllib.parse
from datetime import datetime

import pytest

from shelfscan.operators import pages
from shelfscan.schemas import LISTING_PAGES
from shelfscan.sources import tables
from shelfscan.streaming.jobs import file_stream


def test_declared_schema_is_enforced(spark, sf001):
    pages = tables.listing_pages(spark, sf001)
    assert [f.name for f in pages.schema.fields] == ["category", "capture_seq", "captured_at", "html"]
    with pytest.raises(tables.SchemaMismatchError):
        tables.read_table(spark, tables.table_path(sf001, "card_texts"), pages.schema)


def _page_files(spark, folder, *column_names):
    for number, name in enumerate(column_names):
        (spark.createDataFrame([("Frescos", number, datetime(2026, 3, 2), "<p>")], LISTING_PAGES)
         .withColumnRenamed("html", name).write.parquet(f"{folder}/{number}.parquet"))
    return f"{folder}/*.parquet"


@pytest.mark.parametrize("names", [("html", "markup"), ("markup", "html"), ("html", "html", "markup", "html")])
def test_one_mismatching_file_is_refused(spark, tmp_path, names):
    path = _page_files(spark, tmp_path, *names)
    with pytest.raises(tables.SchemaMismatchError):
        tables.read_table(spark, path, LISTING_PAGES)
    with pytest.raises(tables.SchemaMismatchError):
        file_stream(spark, path, LISTING_PAGES)


def test_matching_files_are_read(spark, tmp_path):
    assert tables.read_table(spark, _page_files(spark, tmp_path, "html", "html"), LISTING_PAGES).count() == 2


def test_copies_a_few_microseconds_apart_are_not_identical(spark):
    rows = [("Frescos", 1, datetime(2026, 3, 2, microsecond=m), "<p>") for m in (100, 900)]
    assert [row.identical for row in pages.repeated_page_captures(spark.createDataFrame(rows, LISTING_PAGES)).collect()] == [False]
