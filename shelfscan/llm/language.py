"""Language of a text by cross-parsing it against a sample text of each language.

A text is cut greedily into the longest phrases that occur in a language's sample. The
language that needs the fewest phrases wins; phrases of a shorter sample weigh less. A suffix automaton of each sample follows all
its phrases; a whole batch of texts is parsed in step, one character of every text at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm.batches import text_slices
from shelfscan.settings import ship_package

UNKNOWN = "und"

# Below this score no language is likelier than all others together.
CLEAR_SCORE = 0.5

# The sample of a language: from each of so many groups of its texts one text, up to so many
# characters of it, and so many bytes in all.
SAMPLE_TEXTS = 64
SAMPLE_CHARACTERS = 2_000
SAMPLE_BYTES = 40_000

# Different letters of a text, roughly. A phrase is as long as it takes to name a place in the
# sample or a letter, so it weighs the logarithm of their number.
_LETTERS = 27

# Texts are parsed in blocks of this length; a phrase never crosses the end of a block.
_BLOCK = 512
_BREAK = np.int32(1 << 30)

_BLANK = 32


def _letters_only(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and bytes over 127, with one blank for whatever stands between."""
    table = np.full(256, _BLANK, np.uint8)
    table[128:] = np.arange(128, 256)
    for upper, lower in zip(range(ord("A"), ord("Z") + 1), range(ord("a"), ord("z") + 1)):
        table[[upper, lower]] = lower
    letters = table[data]
    kept = letters != _BLANK
    kept[1:] |= letters[:-1] != _BLANK
    return letters[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``text``."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in text:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and byte not in steps[state]:
            steps[state][byte] = new
            state = link[state]
        if state >= 0:
            target = steps[state][byte]
            if length[target] > length[state] + 1:
                copy = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = copy
                while state >= 0 and steps[state].get(byte) == target:
                    steps[state][byte] = copy
                    state = link[state]
                target = copy
            link[new] = target
        last = new
    return steps


class CrossParser:
    """Counts the phrases that texts need in each of several sample texts."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        cleaned = [_letters_only(np.frombuffer(samples[name], np.uint8), np.array([0]))[0] for name in self.languages]
        weights = np.log([len(text) + _LETTERS for text in cleaned])
        self._weights = weights / weights.max()
        used = np.unique(np.concatenate(cleaned))
        # Class 0 is the padding behind a text, class 1 any byte that no sample has.
        self._classes = np.ones(256, np.int32)
        self._classes[used] = np.arange(2, len(used) + 2)
        self._width = len(used) + 2
        self._roots, tables = [], []
        for text in cleaned:
            self._roots.append(sum(map(len, tables)))
            tables.append(self._table(suffix_automaton(text.tobytes()), self._roots[-1]))
        self._table_of_all = np.concatenate(tables).reshape(-1)

    def _table(self, steps: list[dict[int, int]], root: int) -> np.ndarray:
        """The next state for each state and class; marked where a phrase ends before it."""
        # A byte that the sample lacks is a phrase of its own, with a state behind all others.
        start = np.full(self._width, root + len(steps), np.int32)
        for byte, state in steps[0].items():
            start[self._classes[byte]] = root + state
        table = np.tile(start | _BREAK, (len(steps) + 1, 1))
        table[0] = start
        of = np.repeat(np.arange(len(steps)), [len(step) for step in steps])
        bytes_ = np.fromiter((byte for step in steps for byte in step), np.int64, len(of))
        states = np.fromiter((state for step in steps for state in step.values()), np.int32, len(of))
        table[of, self._classes[bytes_]] = root + states
        table[:, 0] = root + np.arange(len(table))
        return table

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of phrases of each text (row) in each language (column)."""
        letters, offsets = _letters_only(data, offsets)
        sizes = np.diff(offsets)
        blocks = -(-sizes // _BLOCK)
        first = np.cumsum(blocks) - blocks
        at = np.arange(len(letters)) - np.repeat(offsets[:-1], sizes)
        classes = np.zeros((_BLOCK, int(blocks.sum())), np.int32)
        classes[at % _BLOCK, np.repeat(first, sizes) + at // _BLOCK] = self._classes[letters]
        state = np.repeat(np.array(self._roots, np.int32)[:, None], classes.shape[1], axis=1)
        ended = np.zeros_like(state)
        for column in classes:
            step = self._table_of_all[state * self._width + column]
            ended += step >> 30
            state = step & (_BREAK - 1)
        sums = np.concatenate([np.zeros((len(ended), 1), np.int64), np.cumsum(ended + 1, axis=1)], axis=1)
        return (sums[:, first + blocks] - sums[:, first]).T


    def classify(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the language that needs the fewest phrases, and the score, of each text."""
        phrases = self.phrases(data, offsets)
        # Letters that no sample has are phrases in every language, and weigh the same in each.
        letters, ends = _letters_only(data, offsets)
        unseen = np.diff(np.concatenate([[0], np.cumsum(self._classes[letters] == 1)])[ends])[:, None]
        phrases = unseen + (phrases - unseen) * self._weights
        fewest = phrases.min(axis=1, keepdims=True)
        return phrases.argmin(axis=1), 1 / np.exp(np.maximum(fewest - phrases, -50)).sum(axis=1)


def language_samples(labelled: DataFrame) -> dict[str, bytes]:
    """A bounded sample text of every language in ``labelled`` (text, lang)."""
    text_hash = F.xxhash64("text")
    rows = (labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
            .select("lang", F.pmod(text_hash, F.lit(SAMPLE_TEXTS)).alias("group"), text_hash.alias("hash"),
                    F.substring("text", 1, SAMPLE_CHARACTERS).alias("part"))
            .groupBy("lang", "group").agg(F.min_by("part", "hash").alias("part")).toPandas())
    samples = {lang: "\n".join(part.sort_values("group")["part"]).encode()[:SAMPLE_BYTES]
               for lang, part in rows.groupby("lang")}
    return {lang: sample for lang, sample in samples.items() if any(map(str.isalpha, sample.decode("utf-8", "ignore")))}


_parsers: dict[int, CrossParser] = {}


def _parser(samples: dict[str, bytes]) -> CrossParser:
    """One parser per Python worker, built once for all its tasks."""
    key = hash(tuple(sorted(samples.items())))
    if key not in _parsers:
        _parsers.clear()
        _parsers[key] = CrossParser(samples)
    return _parsers[key]


def identify_language(documents: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """(doc_id, lang_pred, score) for every document, from its text alone.

    ``score`` is near 1 where one language needs clearly fewer phrases than all others, and
    one part in the number of languages where all need the same. A text that is null, empty
    or without any letter is ``und`` with score 0, and so is every text if there are no
    samples. Of equal languages the first in alphabetical order wins.
    """
    ship_package(documents.sparkSession)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(samples)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                best, score = parser.classify(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(best)), batch.column("lettered").slice(first, len(best)),
                     pa.array(np.array(parser.languages, object)[best], pa.string()), pa.array(score)],
                    ["doc_id", "lettered", "lang_pred", "score"])

    # Evaluated before the texts go to Python, where only the first letter has to be found.
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = documents.select(F.col("doc_id").cast("long"), "text", lettered.alias("lettered"))
    if samples:
        rows = rows.mapInArrow(identify, "doc_id long, lettered boolean, lang_pred string, score double")
    else:
        rows = rows.select("doc_id", F.lit(False).alias("lettered"), F.lit(UNKNOWN).alias("lang_pred"),
                           F.lit(0.0).alias("score"))
    return rows.select("doc_id", F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                       F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))


def keep_identified(documents: DataFrame, samples: dict[str, bytes], least_score: float = CLEAR_SCORE) -> DataFrame:
    """The documents whose language is clear, with all their columns.

    Texts without a letter go, and texts that score below ``least_score``: those of a few
    words that several languages share. The rows are not shuffled. Without samples all stay.
    """
    if not samples:
        return documents
    ship_package(documents.sparkSession)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(samples)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                _, score = parser.classify(data, offsets)
                yield batch.slice(first, len(score)).filter(pa.array(score >= least_score))

    return documents.filter(F.col("text").rlike(r"\p{L}")).mapInArrow(keep, documents.schema)


def _fold() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of the stored documents. A third of them is held out from learning."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    samples = language_samples(documents.filter(_fold() != 1))
    return identify_language(documents, samples).select(
        "doc_id", (_fold() == 1).alias("held_out"), "lang_pred", "score")
