"""How the sources of a corpus differ in the words that they use.

Equal texts of a language are collapsed into one, with the number of copies in each source, so
that every text is split into terms once. Counts are weighted by copies. Sources are compared
two by two over the terms that either of them has; terms that both lack count in one go.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.settings import StagedTables, broadcast_if_small, ship_package

# Terms in fewer documents of their language say nothing about a source.
LEAST_DOCUMENTS = 30
# Shares are whole numbers of billionths, smoothed as if each term occurred a few times more.
SCALE, SMOOTHING = 1_000_000_000, 5
# Telling terms listed for each source.
TOP_TERMS = 50

# Runs of ASCII letters and of characters beyond ASCII, in UTF-8.
_TERM = re.compile(rb"[a-z\x80-\xff]+")
# Different terms held by one task before they are handed on.
_HELD_TERMS = 500_000
# Cells of the table of terms by sources that are compared at once.
_CELLS = 1 << 21


def collapse_texts(documents: DataFrame) -> DataFrame:
    """(lang, text, copies): every different text of a language once, with its copies per source.

    Texts are grouped by their SHA-256 digest. Copies are combined before the shuffle, and each
    task sends a text once, however common it is.
    """
    rows = documents.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = (rows.groupBy("lang", "digest", "source").count()
              .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "count")).alias("copies")))
    texts = rows.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    return texts.join(copies, ["lang", "digest"]).drop("digest")


def _tally(counts: dict[tuple[str, str], Counter], documents: dict[tuple[str, str], Counter]) -> pa.RecordBatch:
    """(lang, term, found): each term of a language once, with its counts per source."""
    groups, sizes = list(counts), [len(found) for found in counts.values()]
    of = np.repeat(np.arange(len(groups)), sizes)
    terms = pa.array([term for found in counts.values() for term in found], pa.binary()).dictionary_encode()
    langs = pa.array([lang for lang, _ in groups], pa.string()).dictionary_encode()
    lang, term = langs.indices.to_numpy()[of], terms.indices.to_numpy()
    order = np.lexsort((term, lang))
    lang, term = lang[order], term[order]
    first = np.flatnonzero(np.append(len(term) > 0, (term[1:] != term[:-1]) | (lang[1:] != lang[:-1])))
    values = [np.fromiter((n for found in table.values() for n in found.values()), np.int64, len(of))[order]
              for table in (documents, counts)]
    sources = pa.array([source for _, source in groups], pa.string()).take(pa.array(of[order]))
    found = pa.StructArray.from_arrays([sources, *map(pa.array, values)], ["source", "documents", "count"])
    return pa.RecordBatch.from_arrays(
        [langs.dictionary.take(pa.array(lang[first])), terms.dictionary.take(pa.array(term[first])).cast(pa.string()),
         pa.ListArray.from_arrays(pa.array(np.append(first, len(term)), pa.int32()), found)], ["lang", "term", "found"])


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, text, copies in zip(batch.column("lang").to_pylist(), texts, batch.column("copies").to_pylist()):
            terms = Counter(_TERM.findall(text.as_py().lower()))
            for group in copies:
                key, times = (lang, group["source"]), group["count"]
                if times == 1:
                    counts[key].update(terms)
                    documents[key].update(terms.keys())
                else:
                    counts[key].update({term: n * times for term, n in terms.items()})
                    documents[key].update(dict.fromkeys(terms, times))
        if sum(map(len, counts.values())) > _HELD_TERMS:
            yield _tally(counts, documents)
            counts.clear()
            documents.clear()
    if counts:
        yield _tally(counts, documents)


def count_terms(texts: DataFrame) -> DataFrame:
    """(lang, term, source, documents, count) of collapsed texts, weighted by their copies.

    Tasks add up what they count, and the rest is dealt out by language and term alone, which
    later groupings by term keep to.
    """
    ship_package(texts.sparkSession)
    schema = "lang string, term string, found array<struct<source: string, documents: long, count: long>>"
    return (texts.mapInArrow(_count_batches, schema).repartition("lang", "term")
            .select("lang", "term", F.inline("found")).groupBy("lang", "term", "source")
            .agg(F.sum("documents").alias("documents"), F.sum("count").alias("count")))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + SMOOTHING) / (total + SMOOTHING * terms)), exactly."""
    wide = "decimal(25,0)"
    above, below = F.lit(SCALE).cast("decimal(10,0)") * (count + SMOOTHING).cast(wide), (total + SMOOTHING * terms).cast(wide)
    return 1 + F.call_function("div", above, below)


def _compare_batches(batches: Iterator[pa.RecordBatch], base: dict) -> Iterator[pa.RecordBatch]:
    """Differences between two sources' shares, less those of a term that both lack, added up."""
    sums = {lang: np.zeros((len(sources), len(sources)), np.int64) for lang, (sources, _) in base.items()}
    for batch in batches:
        langs = np.asarray(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            sources, absent = base[lang]
            rows = batch.column("shares").filter(pa.array(langs == lang))
            size = max(1, _CELLS // len(sources))
            for part in (rows.slice(first, size) for first in range(0, len(rows), size)):
                flat = part.flatten()
                row = np.repeat(np.arange(len(part)), part.value_lengths())
                column = np.asarray([sources[name] for name in flat.field("source").to_pylist()])
                shares, has = np.tile(absent, (len(part), 1)), np.zeros((len(part), len(sources)), bool)
                shares[row, column], has[row, column] = flat.field("share").to_numpy(), True
                for one in range(len(sources)):
                    mine, theirs = shares[has[:, one]], has[has[:, one]]
                    # A term that both have counts once, for the first of them.
                    counts = ~theirs | (np.arange(len(sources)) > one)
                    more = np.abs(mine - mine[:, one:one + 1]) - np.abs(absent - absent[one])
                    sums[lang][one] += (more * counts).sum(axis=0)
    for lang, (sources, _) in base.items():
        both, names = sums[lang] + sums[lang].T, list(sources)
        one, other = np.nonzero(both)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(one), pa.string()), pa.array([names[i] for i in one], pa.string()),
             pa.array([names[i] for i in other], pa.string()), pa.array(both[one, other])],
            ["lang", "source", "item", "more"])


def audit_sources(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source is from others, and why.

    ``pair`` rows give the distance to every other source of the language, ``term`` rows the
    terms that the source uses more than its language as a whole. Values are billionths. NULL
    texts, languages and sources count as empty; every source is listed, also without terms. An
    empty table gives no rows. Other columns are ignored.

    Sources are held in memory with their totals: the result has a row for each pair of them.
    """
    spark = documents.sparkSession
    tables = StagedTables(spark)
    rows = documents.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
                              for name in ("text", "lang", "source")])
    kept = tables.stage(
        count_terms(collapse_texts(rows)).groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("count").alias("total"),
             F.collect_list(F.struct("source", "count")).alias("counts"))
        .filter(F.col("documents") >= least_documents), "audit-terms")
    single = kept.select("lang", "term", "total", F.inline("counts"))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_size"))
    sizes = single.groupBy("lang", "source").agg(F.sum("count").alias("size"))
    zero = F.lit(0).cast("long")
    groups = (rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
              .select("lang", "source", *[F.coalesce(name, zero).alias(name) for name in ("size", "terms", "lang_size")])
              .withColumn("absent", F.when(F.col("terms") > 0, _share(zero, F.col("size"), F.col("terms")))))
    groups = tables.stage(groups, "audit-sources")

    shares = tables.stage(
        single.join(broadcast_if_small(groups), ["lang", "source"])
        .select("lang", "source", "term", _share(F.col("count"), F.col("size"), F.col("terms")).alias("share"),
                _share(F.col("total"), F.col("lang_size"), F.col("terms")).alias("usual")), "audit-shares")
    telling = shares.filter(F.col("share") > F.col("usual")).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))

    base: dict = {}
    for row in groups.filter("terms > 0").orderBy("lang", "source").collect():
        sources, absent = base.setdefault(row.lang, ({}, []))
        sources[row.source] = len(sources)
        absent.append(row.absent)
    base = {lang: (sources, np.array(absent, np.int64)) for lang, (sources, absent) in base.items()}
    more = (shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share")).alias("shares"))
            .mapInArrow(lambda batches: _compare_batches(batches, base), "lang string, source string, item string, more long")
            .groupBy("lang", "source", "item").agg(F.sum("more").alias("more")))
    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("_absent"))
    apart = (groups.join(others, "lang").filter(F.col("source") != F.col("item"))
             .join(more, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     (F.coalesce(F.col("terms") * F.abs(F.col("absent") - F.col("_absent")), zero)
                      + F.coalesce("more", zero)).alias("value")))

    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return (telling.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)
            .union(apart.withColumn("rank", F.row_number().over(order))))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all stored documents."""
    return audit_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
