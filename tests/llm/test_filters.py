"""Language and quality on held-out documents, licences, and the pipeline's stages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfscan.llm import language, licenses, quality

SCHEMA = "doc_id long, text string"
ODD = [(1, None), (2, ""), (3, "123 !?"), (4, "x"), (None, "the thing"), (5, "the " * 5000), (5, "the the"), (6, "日本")]


def test_language_of_held_out_documents(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, f"{data_root}/sf0.01").filter("held_out").join(documents, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    samples = {"en": b"the thing that they think " * 20, "de": b"das ding das sie denken " * 20}
    rows = language.identify_language(spark.createDataFrame(ODD, SCHEMA), samples).collect()
    assert len(rows) == len(ODD)
    found = {row.doc_id: (row.lang_pred, row.score) for row in rows}
    assert found[1] == found[2] == found[3] == ("und", 0.0)
    assert found[None][0] == "en" and found[None][1] > 0.5
    assert found[6][1] == pytest.approx(0.5)


def test_phrases_are_longest_matches():
    parser = language.CrossParser({"a": b"abcabd", "b": b"xyzxyw"})
    import numpy as np
    data = np.frombuffer(b"abcabdxab", np.uint8)
    assert parser.phrases(data, np.array([0, 6, 9])).tolist() == [[1, 6], [2, 3]]


def test_short_sample_leaves_other_languages_alone(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    samples = language.language_samples(documents.filter("doc_id % 2 = 0")) | {"xx": b"ok then"}
    asked = documents.filter("doc_id % 2 = 1").withColumn("text", F.substring("text", 1, 200))
    found = language.identify_language(asked, samples).join(documents, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_unclear_documents_go_with_all_columns_kept(spark):
    samples = {"en": b"the thing that they think " * 20, "de": b"das ding das sie denken " * 20}
    frame = spark.createDataFrame([(*row, 1.5) for row in ODD], f"{SCHEMA}, score double")
    left = language.keep_identified(frame, samples, 0.6)
    assert left.columns == frame.columns
    assert {row.doc_id for row in left.collect()} == {None, 5}


def test_quality_of_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    found = quality.document_quality(spark, f"{data_root}/sf0.1").filter("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.97


def test_quality_of_odd_texts(spark):
    documents = spark.createDataFrame(ODD, SCHEMA)
    labels = spark.createDataFrame([(5, 1), (4, 0), (None, 1), (1, None)], "doc_id long, quality int")
    rows = quality.score_quality(documents, labels).collect()
    assert len(rows) == len(ODD)
    assert all(0 <= row.score <= 1 for row in rows)
    sound, poor = ["The cat sat on the old mat, and slept."] * 20, ["$$$ 99 !!! zz$$ @@ 7"] * 20  # made up
    texts = spark.createDataFrame([(n, f"{text} {n}") for n, text in enumerate(sound + poor)], SCHEMA)
    every = spark.createDataFrame([(n, int(n < 20)) for n in range(40)], "doc_id long, quality int")
    assert {row.doc_id for row in quality.keep_good(texts, every).collect()} == set(range(20))
    without = quality.score_quality(documents, labels.filter("quality = 0")).collect()
    assert {row.score for row in without} == {0.5}


def test_licenses_from_notices_and_directories(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c.txt", "nothing here"),
        ("a/d.txt", "text\n# Licensed under the Apache License, Version 2.0.\nmore"), ("e/f.txt", None),
        ("a/b/g/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("a/b/g/h/i.txt", "x"), ("top.txt", "A driving licence costs money, and much time as well."), (None, "x"),
        ("a/d.txt", "text")], "path string, text string")
    got = sorted({(row.path, row.license, row.licensed_by) for row in licenses.scan_licenses(files).collect()}, key=str)
    assert got == sorted([
        ("a/LICENSE", "MIT", "a/LICENSE"), ("a/b/c.txt", "MIT", "a/LICENSE"), ("a/d.txt", "Apache-2.0", "a/d.txt"),
        ("e/f.txt", None, None), ("a/b/g/COPYING", "GPL-3.0-only", "a/b/g/COPYING"),
        ("a/b/g/h/i.txt", "GPL-3.0-only", "a/b/g/COPYING"), ("top.txt", None, None), (None, None, None)], key=str)
    assert licenses.scan_licenses(files.limit(0)).count() == 0


def test_full_texts_of_licenses(spark):
    texts = dict(licenses.license_texts())
    # Made up for the test: holders of rights.
    holder = "Copyright (c) 2020, A. Person\nAll rights reserved.\n\n"
    files = spark.createDataFrame(
        [(f"{name}/LICENSE", holder + text) for name, text in texts.items()]
        + [("MIT/a.c", "/* All rights reserved. */"), ("none/LICENSE", "All rights reserved."), ("none/a.c", "x")],
        "path string, text string")
    got = {row.path: row.license for row in licenses.scan_licenses(files).collect()}
    assert got == {f"{name}/LICENSE": name for name in texts} | {
        "MIT/a.c": "MIT", "none/LICENSE": licenses.RESERVED, "none/a.c": licenses.RESERVED}


def test_licence_files_with_several_sections(spark):
    """Made-up files: an own licence before those of others, and rights given beside a reservation."""
    texts = dict(licenses.license_texts())
    rule = "\n\n" + "-" * 60 + "\n\n"
    files = spark.createDataFrame([
        ("a/LICENSE.txt", texts["Apache-2.0"] + rule + "This project includes code of others.\n" + texts["BSD-3-Clause"]
         + rule + texts["MIT"]),
        ("b/LICENSE", "Copyright (C) 2000 A. Person.\nAll rights reserved.\n\nRedistribution in any form is permitted if the "
                      "authors are thanked, and if no product carries their names.")], "path string, text string")
    assert {row.path: row.license for row in licenses.scan_licenses(files).collect()} == {"a/LICENSE.txt": "Apache-2.0", "b/LICENSE": None}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score_quality(empty, labels).count() == 0
    assert quality.keep_good(empty, labels).count() == 0
    assert language.identify_language(empty, {}).count() == 0
