"""Declared schemas of every table the jobs read or write. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(38, 18)

CATEGORIES = T.StructType([
    T.StructField("category_ord", T.IntegerType()),
    T.StructField("category", T.StringType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("capture_seq", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

CARD_TEXTS = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("capture_seq", T.LongType()),
    T.StructField("card_pos", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("next_class", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
])

CRAWL_CARDS = T.StructType([f for f in CARD_TEXTS.fields if f.name != "next_class"])

OFFER_FEED = T.StructType([
    T.StructField("feed_seq", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price_min", T.StringType()),
    T.StructField("price_max", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

# Columns of the captured tables that hold a value in every row.
NEVER_NULL = frozenset({"capture_seq", "captured_at", "html", "card_pos", "category", "feed_seq", "received_at"})

PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price_min", PRICE),
    T.StructField("price_max", PRICE),
])

CARD = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("price_text", T.StringType()),
])

# What the markup reader returns for one page.
PARSED_PAGE = T.StructType([
    T.StructField("cards", T.ArrayType(CARD)),
    T.StructField("next_class", T.StringType()),
])

# Columns of a card rejected on its way to the product table.
REJECT_COLUMNS = ["category_ord", "category", "page_no", "card_pos", "name", "price_text", "status"]

# Columns of an accepted offer.
OFFER_COLUMNS = ["category_ord", "category", "page_no", "card_pos", "name", "price_text",
                 "price_min", "price_max"]

CRAWL_KEY = ["category_ord", "page_no", "card_pos"]

# A card refused on its way to the product table, with its reason.
REJECTS = T.StructType([
    T.StructField("category_ord", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("card_pos", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("status", T.StringType()),
])

# A fed row the product table refused, as sent, with its reason.
FEED_REJECTS = T.StructType([
    T.StructField("feed_seq", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price_min", T.StringType()),
    T.StructField("price_max", T.StringType()),
    T.StructField("status", T.StringType()),
])
