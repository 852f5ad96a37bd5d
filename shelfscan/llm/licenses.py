"""Licences of files: from their own notices, else from the nearest directory that has one.

Every line that speaks of a licence, and every licence file as a whole, is compared with the
notices of known licences by the cosine of sparse TF-IDF vectors; licence files are compared
with the full texts of common licences too. Files without a notice of
their own inherit the licence of the licence file in the nearest directory above them.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.settings import StagedTables

# Lines with a lower cosine to every notice count as ordinary text.
LEAST_COSINE = 0.6

# A reservation of rights names no licence, so any licence that a file has or inherits counts first.
RESERVED = "LicenseRef-proprietary"

# Common notices of well-known licences, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause Simplified License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause New or Revised License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("ISC", "Released under the ISC License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    (RESERVED, "All rights reserved"),
]

_MENTION = r"(?i)licen[cs]|creative commons|\bcc0?[ -]|public domain|all rights reserved"
# A line of signs, which parts the sections of a licence file.
_RULE = r"(?m)^[ \t]*[-=*#_+]{10,}[ \t\r]*$"
# Words that give rights. A reservation of rights in the same text says nothing.
_GRANT = r"(?i)permission|permitted|\bgrant|redistribut"
_LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice|unlicense)[^/]*$"


def license_texts() -> list[tuple[str, str]]:
    """Full texts of common licences, by SPDX identifier."""
    texts = {file.name.removesuffix(".txt"): file.read_text("utf-8")
             for file in resources.files("shelfscan.llm").joinpath("license_texts").iterdir()}
    # The AGPL differs from the GPL by its name, a part of the preamble and one section.
    texts["AGPL-3.0-only"] = (texts["GPL-3.0-only"].replace("GNU General", "GNU Affero General")
                              .replace("GNU GENERAL", "GNU AFFERO GENERAL"))
    return sorted(texts.items())


def _terms(text: str) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda term: term != "")


def _notices_of(files: DataFrame) -> DataFrame:
    """(path, whole, at, grants, notice, key): each different line of a file that mentions a
    licence, and every section of a licence file. ``key`` stands for the notice in all that
    follows, as licence texts are long."""
    whole = F.col("path").rlike(_LICENSE_FILE)
    lines = F.filter(F.split("text", r"[\n\r]+"), lambda line: line.rlike(_MENTION))
    sections = F.filter(F.split("text", _RULE), lambda section: section.rlike(r"\p{L}"))
    return files.filter(whole | F.col("text").rlike(_MENTION)).select(
        "path", whole.alias("whole"), F.col("text").rlike(_GRANT).alias("grants"),
        F.posexplode(F.array_distinct(F.when(whole, F.concat(sections, lines)).otherwise(lines))).alias("at", "notice")
    ).withColumn("key", _key("notice"))


def _key(notice: str) -> Column:
    return F.unhex(F.sha2(notice, 256))


def _templates(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """(license, template, term, count) of known notices, which have numbers for names."""
    known = spark.createDataFrame([(n, *notice) for n, notice in enumerate(notices)], "template int, license string, notice string")
    return known.select("license", "template", F.explode(_terms("notice")).alias("term")).groupBy("license", "template", "term").count()


def match_notices(notices: DataFrame, templates: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """(key, license, cosine) of the nearest template, for every different notice near one.

    ``notices`` has key and notice, ``templates`` is a small table of license, template, term and
    count. Terms weigh by their number in a text and by how rare they are among all notices. Any
    term that no template has counts as seen once.
    """
    counted = (notices.dropDuplicates(["key"]).select("key", F.explode(_terms("notice")).alias("term"))
               .groupBy("key", "term").count())
    vocabulary = templates.select("term").distinct()
    # As many rows as the templates have terms.
    seen = counted.join(F.broadcast(vocabulary), "term", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("seen"))
    total = notices.agg(F.count_distinct("key")).first()[0]
    weight = F.col("count") * (F.log(F.lit(total + 1) / F.coalesce("seen", F.lit(1))) + 1)
    weighted = templates.join(F.broadcast(seen), "term", "left").select("license", "template", "term", weight.alias("known"))
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("known") ** 2)).alias("template_norm"))
    weighted = weighted.join(F.broadcast(norms), "template")
    weights = counted.join(F.broadcast(seen), "term", "left").select("key", "term", weight.alias("weight"))
    norm = weights.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    likeness = (weights.join(F.broadcast(weighted), "term").groupBy("key", "license", "template")
                .agg(F.sum(F.col("weight") * F.col("known") / F.col("template_norm")).alias("likeness")))
    return (likeness.join(norm, "key").select("key", "license", (F.col("likeness") / F.col("norm")).alias("cosine"))
            .filter(F.col("cosine") >= least_cosine)
            .groupBy("key").agg(F.max_by(F.struct("license", "cosine"), F.struct("cosine", "license")).alias("best"))
            .select("key", "best.license", "best.cosine"))


def _directory(path: str) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licenses(files: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """path, license, cosine and licensed_by for every file.

    ``files`` needs ``path`` (parts separated by ``/``) and ``text``; other columns are ignored.
    A file's own notice counts first: in a licence file the first section with the full text of a
    licence, else the nearest notice, equally near ones by name. "All rights reserved" counts only
    where a file gives no rights, has no other notice and inherits none. Then the
    nearest directory from its own upwards with a licence file counts. ``licensed_by`` is the
    path of the file that holds the notice. All three are null where there is no notice. Null
    texts have none of their own. A file without a path gets no licence. Repeated paths are one file
    with all their notices; each of the rows is returned.
    """
    spark = files.sparkSession
    tables = StagedTables(spark)
    notices = tables.stage(_notices_of(files.select("path", "text").filter("text IS NOT NULL")), "notices")
    templates = tables.stage(_templates(spark, NOTICES).coalesce(1), "notice-terms")
    full = tables.stage(_templates(spark, license_texts()).coalesce(1), "license-terms")
    # The known texts count as notices too, so that common words weigh little among few files.
    texts = spark.createDataFrame(license_texts(), "license string, notice string").select(_key("notice").alias("key"), "notice")
    of_files = notices.filter("whole").select("key", "notice").union(texts)
    matched = tables.stage(
        match_notices(notices, templates, least_cosine).withColumn("full", F.lit(False))
        .union(match_notices(of_files, full, least_cosine).withColumn("full", F.lit(True))), "matched-notices")
    named = F.col("license") != RESERVED
    # The first section that is a licence's full text counts before the nearest line.
    rank = F.struct(named, "full", F.when(F.col("full"), -F.col("at")), "cosine", "license")
    own = tables.stage(
        notices.drop("notice").join(matched, "key").filter("whole OR NOT full").filter(named | ~F.col("grants"))
        .groupBy("path", "whole").agg(F.max_by(F.struct("license", "cosine"), rank).alias("own")), "own-licenses")

    licensed = (own.filter("whole AND path IS NOT NULL").groupBy(_directory("path").alias("above"))
                .agg(F.max_by(F.struct("own.license", "own.cosine", "path"), F.struct(
                    F.col("own.license") != RESERVED, "own.cosine", "own.license", "path"))
                     .alias("inherited")))
    parts = F.split("directory", "/")
    directories = files.select(_directory("path").alias("directory")).distinct().filter("directory IS NOT NULL")
    ancestors = directories.select("directory", F.explode(F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))).alias("above"))
    nearest = tables.stage(
        ancestors.join(licensed, "above").groupBy("directory")
        .agg(F.max_by("inherited", F.length("above")).alias("inherited")), "directory-licenses")
    return (files.select("path", _directory("path").alias("directory"))
            .join(own.select("path", "own"), "path", "left").join(nearest, "directory", "left")
            .withColumn("own", F.when((F.col("own.license") != RESERVED) | F.col("inherited").isNull(), F.col("own")))
            .select("path", F.coalesce("own.license", "inherited.license").alias("license"),
                    F.coalesce("own.cosine", "inherited.cosine").alias("cosine"),
                    F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("inherited.path")).alias("licensed_by")))
