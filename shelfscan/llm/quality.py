"""Text quality from trusted positives and unlabelled text (positive-unlabelled learning).

A linear model over text statistics minimises the non-negative unbiased risk: documents
labelled good count as positives, text without a label as a mixture of good and bad in the
share that the class prior gives. Labels of bad documents serve only to estimate that prior.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm.batches import range_hashes, text_slices, word_bounds
from shelfscan.settings import StagedTables, ship_package

# Documents that the model is fitted on, at most, of each kind. Scores and the class prior
# cover all documents.
SAMPLE_ROWS = 10_000
# A document is good from this score on.
GOOD_SCORE = 0.3

_STEPS, _RATE, _DECAY = 800, 0.05, 1e-4


def _byte_groups() -> np.ndarray:
    """One group for each ASCII sign, and one each for digits, capitals, letters and the rest."""
    groups = np.zeros(256, np.int64)
    signs = [byte for byte in range(33, 127) if not chr(byte).isalnum()]
    groups[signs] = np.arange(1, len(signs) + 1)
    for number, test in enumerate([str.isdigit, str.isupper, str.islower], len(signs) + 1):
        groups[[byte for byte in range(128) if test(chr(byte))]] = number
    groups[[9, 10, 13, 32]] = [len(signs) + 4, len(signs) + 5, len(signs) + 6, len(signs) + 7]
    groups[128:] = len(signs) + 8
    return groups


_GROUPS = _byte_groups()
_N_GROUPS = int(_GROUPS.max()) + 1


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of float32 statistics for every text; zeros for an empty one."""
    rows = len(offsets) - 1
    sizes = np.maximum(np.diff(offsets), 1)[:, None]
    row = np.repeat(np.arange(rows), np.diff(offsets))
    shares = np.bincount(row * _N_GROUPS + _GROUPS[data], minlength=rows * _N_GROUPS).reshape(rows, -1) / sizes

    starts, ends = word_bounds(data, offsets)
    words = range_hashes(data, starts, ends)
    of = np.searchsorted(offsets, starts, side="right") - 1
    counts = np.maximum(np.bincount(of, minlength=rows), 1)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
    order = np.lexsort((words, of))
    first = np.ones(len(words), bool)
    first[1:] = (words[order][1:] != words[order][:-1]) | (of[order][1:] != of[order][:-1])
    different = np.bincount(of[order], first, minlength=rows)
    length = np.bincount(of, ends - starts, minlength=rows) / counts
    more = np.stack([np.bincount(of, again, minlength=rows) / counts,
                     different / counts ** 0.8, np.log1p(length), np.log1p(counts)], axis=1)
    return np.concatenate([np.log1p(100 * shares), more], axis=1).astype(np.float32)


def _with_statistics(documents: DataFrame) -> DataFrame:
    """(doc_id, statistics) with the statistics as float32 values in one binary column."""
    ship_package(documents.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                found = [row.tobytes() for row in text_statistics(data, offsets)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(found)), pa.array(found, pa.binary())],
                    ["doc_id", "statistics"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, statistics binary")


def _matrix(values: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.float32).reshape(len(values), -1).astype(np.float64)


@dataclass
class QualityModel:
    """Weights over standardised statistics."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, statistics: np.ndarray) -> np.ndarray:
        # Beyond six deviations a statistic says nothing more.
        values = np.clip((statistics - self.mean) / self.scale, -6, 6)
        return 1 / (1 + np.exp(-np.clip(values @ self.weights + self.bias, -30, 30)))


def fit_positive_unlabelled(positives: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative unbiased risk with the logistic loss, by Adam.

    The risk of the negatives is that of the unlabelled rows less ``prior`` times that of the
    positives taken as negatives. Where it falls below zero, the step raises it again.
    """
    both = np.concatenate([positives, unlabelled])
    model = QualityModel(both.mean(axis=0), both.std(axis=0) + 1e-3, np.zeros(both.shape[1]), 0.0)
    p, u = (np.append(np.clip((x - model.mean) / model.scale, -6, 6), np.ones((len(x), 1)), axis=1)
            for x in (positives, unlabelled))
    weights = np.zeros(p.shape[1])
    moment, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        score_p, score_u = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (p, u))
        as_negative = prior * p.T @ score_p / len(p)
        negative_risk = -np.log1p(-score_u + 1e-12).mean() + prior * np.log1p(-score_p + 1e-12).mean()
        negative_slope = u.T @ score_u / len(u) - as_negative
        if negative_risk >= 0:
            slope = prior * p.T @ (score_p - 1) / len(p) + negative_slope
        else:
            slope = -negative_slope
        slope += _DECAY * weights
        moment = 0.9 * moment + 0.1 * slope
        square = 0.999 * square + 0.001 * slope ** 2
        weights -= _RATE * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    model.weights, model.bias = weights[:-1], float(weights[-1])
    return model


def _sample(statistics: DataFrame, rows: int) -> np.ndarray:
    """Up to ``rows`` different rows of statistics, those with the smallest hashes."""
    statistics = statistics.select("statistics", F.xxhash64("statistics").alias("hash"))
    # Only hashes below a limit are sorted: about twice as many rows as wanted, whatever their number.
    different = statistics.agg(F.approx_count_distinct("hash")).first()[0]
    limit = min(2 ** 64 * 2 * (rows + 100) // max(different, 1), 2 ** 64 - 1) - 2 ** 63
    smallest = statistics.filter(F.col("hash") <= limit).distinct().orderBy("hash").limit(rows)
    values = smallest.toPandas()["statistics"]
    return _matrix(values) if len(values) else np.zeros((0, 1))


def fit_quality(measured: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit a model on documents with statistics; None without any positive one."""
    known = labels.filter("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    labelled = measured.join(known, "doc_id", "left")
    prior = known.agg(F.avg("quality")).first()[0]
    positives = _sample(labelled.filter("quality = 1"), sample_rows)
    unlabelled = _sample(labelled.filter("quality IS NULL"), sample_rows)
    if not len(unlabelled):  # every document has a label: all together are the mixture
        unlabelled = _sample(measured, sample_rows)
    return fit_positive_unlabelled(positives, unlabelled, prior) if len(positives) and len(unlabelled) else None


def score_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, score) for every document; a higher score means that it is likelier good.

    ``documents`` needs ``doc_id`` and ``text``; ``labels`` has doc_id and quality (1 good, 0
    bad) of the documents to learn from. Null and empty texts are scored like any text. Rows
    without a doc_id are scored, too. Without any positive label every score is 0.5. If every
    document has a label, all of them stand in for the unlabelled ones.
    """
    tables = StagedTables(documents.sparkSession)
    measured = tables.stage(_with_statistics(documents), "text-statistics")
    model = fit_quality(measured, labels, sample_rows)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = model.score(_matrix(batch["statistics"])) if model and len(batch) else 0.5
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": values})

    return measured.mapInPandas(score, "doc_id long, score double")


def keep_good(documents: DataFrame, labels: DataFrame, least_score: float = GOOD_SCORE) -> DataFrame:
    """The documents that score at least ``least_score``, with all their columns.

    Scores are as in ``score_quality``. Every row is judged by its own text, whatever its
    doc_id, and the rows are not shuffled.
    """
    tables = StagedTables(documents.sparkSession)
    measured = tables.stage(_with_statistics(documents), "text-statistics")
    model = fit_quality(measured, labels)
    tables.free(measured)
    if model is None:
        return documents

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                good = model.score(text_statistics(data, offsets).astype(np.float64)) >= least_score
                yield batch.slice(first, len(good)).filter(pa.array(good))

    return documents.mapInArrow(keep, documents.schema)


def _fold() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the stored documents. A fifth of the labels is held out from learning."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(_fold() != 0)
    return score_quality(documents, labels).select(
        "doc_id", (_fold() == 0).alias("held_out"), "score",
        F.when(F.col("score") >= GOOD_SCORE, 1).otherwise(0).alias("predicted"))
