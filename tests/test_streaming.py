"""Streams over files that arrive in pieces, out of order, with copies; stop and resume."""

from __future__ import annotations

from conftest import spark_rows
from shelfscan import schemas
from shelfscan.operators import cards as card_ops
from shelfscan.operators import reports
from shelfscan.plans import feed_load, listing
from shelfscan.settings import fresh_folder
from shelfscan.sources import tables
from shelfscan.streaming import jobs


def split_into_files(df, folder: str, pieces: int) -> list[str]:
    """Write ``df`` as ``pieces`` folders of files, rows shuffled across them."""
    from pyspark.sql import functions as F
    shuffled = df.withColumn("_piece", (F.rand(11) * pieces).cast("int"))
    paths = []
    for piece in range(pieces):
        path = f"{folder}/piece-{piece}"
        shuffled.filter(F.col("_piece") == piece).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_status_counts_resume_without_double_counting(spark, odd):
    cards = tables.card_texts(spark, odd)
    work = fresh_folder(spark, "stream-test")
    # Copies on purpose: every row arrives twice, in different files.
    split_into_files(cards.unionByName(cards), f"{work}/staging", 4)
    landing = f"{work}/landing"
    import shutil

    def local(path: str) -> str:
        return path[len("file:"):] if path.startswith("file:") else path

    for piece in range(2):
        shutil.copytree(local(f"{work}/staging/piece-{piece}"), local(f"{landing}/piece-{piece}"))
    stream = jobs.file_stream(spark, f"{landing}/*", schemas.CARD_TEXTS, files_per_batch=1)
    target = f"{work}/counts"
    jobs.run_counts_stream(jobs.status_counts_stream(stream), target, f"{work}/ck", jobs.STATUS_COUNTS)
    for piece in range(2, 4):
        shutil.copytree(local(f"{work}/staging/piece-{piece}"), local(f"{landing}/piece-{piece}"))
    stream = jobs.file_stream(spark, f"{landing}/*", schemas.CARD_TEXTS, files_per_batch=1)
    result = jobs.run_counts_stream(jobs.status_counts_stream(stream), target, f"{work}/ck",
                                    jobs.STATUS_COUNTS).read()
    assert spark_rows(result) == spark_rows(reports.status_counts(card_ops.card_status(cards)))


def test_feed_stream_matches_batch_load(spark, odd):
    feed = tables.offer_feed(spark, odd)
    work = fresh_folder(spark, "stream-feed-test")
    split_into_files(feed.unionByName(feed.limit(50)), f"{work}/in", 3)
    stream = jobs.file_stream(spark, f"{work}/in/*", schemas.OFFER_FEED, files_per_batch=1)
    jobs.land_feed(stream, f"{work}/landed", f"{work}/ck")
    got = jobs.load_landed_feed(spark, f"{work}/landed", f"{work}/products").read()
    assert spark_rows(got) == spark_rows(feed_load.load_offer_feed(spark, odd))


def stopped_and_resumed(spark, rows, schema, run) -> str:
    """Let ``run(stream, work folder)`` see half of the files, then all; every row comes twice."""
    work = fresh_folder(spark, "resumed-stream")
    pieces = split_into_files(rows.unionByName(rows), f"{work}/staging", 4)
    for arrived in (pieces[:2], pieces[2:]):
        for path in arrived:
            spark.read.parquet(path).coalesce(1).write.parquet(path.replace("staging", "landing"))
        run(jobs.file_stream(spark, f"{work}/landing/*", schema, files_per_batch=1), work)
    return work


def test_offers_resume_without_lost_or_repeated_rows(spark, odd):
    categories = tables.categories(spark, odd)
    work = stopped_and_resumed(
        spark, tables.listing_pages(spark, odd), schemas.LISTING_PAGES,
        lambda stream, work: jobs.land_parsed_pages(stream, categories, f"{work}/landed", f"{work}/ck"))
    assert spark_rows(jobs.offers_of_landed_pages(spark, f"{work}/landed")) == \
        spark_rows(listing.extract_offers(spark, odd))


def test_feed_resumes_without_lost_or_repeated_rows(spark, odd):
    work = stopped_and_resumed(
        spark, tables.offer_feed(spark, odd), schemas.OFFER_FEED,
        lambda stream, work: jobs.land_feed(stream, f"{work}/landed", f"{work}/ck"))
    assert spark_rows(jobs.load_landed_feed(spark, f"{work}/landed", f"{work}/products").read()) == \
        spark_rows(feed_load.load_offer_feed(spark, odd))
