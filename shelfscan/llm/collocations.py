"""Phrases whose words occur together far more often than apart.

Every shard of the corpus turns its sorted word sequences into weighted acyclic automata: a
path of up to three words leads to its count, and phrases with the same beginning share it. The
automata are split by the first two words of their paths, and those of equal ranges are united
by adding up weights. The weight of a beginning is the sum of the paths through it. Only
frequent phrases leave the automata; the counts of their parts are looked up among them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.llm.batches import expand_ranges
from shelfscan.settings import StagedTables, broadcast_if_small, ship_package

# A phrase that occurs less often is no candidate.
LEAST_COUNT = 10
TOP_PHRASES = 2000
# Text handled at once, and characters of the corpus for each range of beginnings: both bound memory.
_SHARD_BYTES = 1 << 22
_RANGE_CHARS = 1 << 23

# Ends a piece of text, and stands for a missing word in a path. UTF-8 has no such byte.
_END = b"\xff"
_PIECES = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _END * 10)


class PhraseAutomaton:
    """Counts of phrases of up to three words, in the order of their words.

    ``arcs`` holds the words of the three levels, ``fans`` how many arcs of the next level each
    arc of the first two leads to, and ``weights`` the count of every path. A path that ends
    early has ``_END`` for its missing words.
    """

    def __init__(self, words: list[bytes], arcs: list[np.ndarray], fans: list[np.ndarray], weights: np.ndarray):
        self.words, self.arcs, self.fans, self.weights = words, arcs, fans, weights

    @classmethod
    def from_sorted(cls, words: list[bytes], paths: np.ndarray, weights: np.ndarray) -> PhraseAutomaton:
        """Build from different paths in order, one row of three word numbers each."""
        new = np.ones((len(paths), 2), bool)
        new[1:, 0] = paths[1:, 0] != paths[:-1, 0]
        new[1:, 1] = new[1:, 0] | (paths[1:, 1] != paths[:-1, 1])
        first, second = np.flatnonzero(new[:, 0]), np.flatnonzero(new[:, 1])
        fans = [np.diff(np.searchsorted(second, np.append(first, len(paths)))), np.diff(np.append(second, len(paths)))]
        return cls(words, [paths[first, 0], paths[second, 1], paths[:, 2]], fans, weights)

    def paths(self) -> np.ndarray:
        second = np.repeat(self.arcs[0], self.fans[0])
        return np.stack([np.repeat(second, self.fans[1]), np.repeat(self.arcs[1], self.fans[1]), self.arcs[2]], axis=1)

    def to_bytes(self) -> tuple[bytes, bytes]:
        """The words, and all numbers."""
        parts = [np.array([len(arcs) for arcs in self.arcs]), *self.arcs, *self.fans, self.weights]
        return b" ".join(self.words), np.concatenate(parts).astype("<u4").tobytes()

    @classmethod
    def from_bytes(cls, words: bytes, numbers: bytes) -> PhraseAutomaton:
        values = np.frombuffer(numbers, "<u4").astype(np.int64)
        sizes = values[:3]
        parts = np.split(values[3:], np.cumsum([*sizes, *sizes[:2]]))
        return cls(words.split(b" "), parts[:3], parts[3:5], parts[5])


def unite(automata: list[PhraseAutomaton]) -> PhraseAutomaton:
    """One automaton with the weights of equal paths added up."""
    known = pa.array([word for automaton in automata for word in automaton.words], pa.binary()).dictionary_encode()
    number, offset, paths = known.indices.to_numpy(), 0, []
    for automaton in automata:
        paths.append(number[offset + automaton.paths()])
        offset += len(automaton.words)
    return _sorted_automaton(known.dictionary, np.concatenate(paths), np.concatenate([a.weights for a in automata]))


def _order_of(paths: np.ndarray, words: int) -> np.ndarray:
    """The order of paths by their word numbers, all below ``words``."""
    if words ** 3 < 1 << 63:  # fits in one number, which sorts faster
        return np.argsort((paths[:, 0] * words + paths[:, 1]) * words + paths[:, 2])
    return np.lexsort(paths.T[::-1])


def _sorted_automaton(words: pa.Array, paths: np.ndarray, weights: np.ndarray) -> PhraseAutomaton:
    """Put ``paths`` in the byte order of their words and add up equal ones."""
    order = pc.array_sort_indices(words).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    paths = rank[paths]
    by_path = _order_of(paths, len(order))
    paths, weights = paths[by_path], weights[by_path]
    first = np.flatnonzero(np.append(True, (paths[1:] != paths[:-1]).any(axis=1))) if len(paths) else np.zeros(0, int)
    sums = np.add.reduceat(weights, first) if len(paths) else weights
    return PhraseAutomaton.from_sorted(words.take(pa.array(order)).to_pylist(), paths[first], sums)


def phrase_paths(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words of ``texts``, and paths with weights: one for each start of a phrase, and every word alone."""
    marked = _END.join(texts).lower().translate(_PIECES).replace(_END, b" \xff ")
    coded = pa.array([*marked.split(), _END, _END], pa.binary()).dictionary_encode()
    ids, end = coded.indices.to_numpy().astype(np.int64), coded.dictionary.index(pa.scalar(_END, pa.binary())).as_py()
    starts = np.flatnonzero(ids != end)
    alone = np.bincount(ids[starts], minlength=len(coded.dictionary))
    single = np.flatnonzero(alone)
    starts = starts[ids[starts + 1] != end]
    longer = np.stack([ids[starts], ids[starts + 1], ids[starts + 2]], axis=1)
    ends = np.full_like(single, end)
    paths = np.concatenate([np.stack([single, ends, ends], axis=1), longer])
    return coded.dictionary, paths, np.concatenate([alone[single], np.ones(len(longer), np.int64)])


def _split_ranges(automaton: PhraseAutomaton, ranges: int) -> Iterator[tuple[int, PhraseAutomaton]]:
    """The parts of an automaton whose paths begin in the same range, each with the words it needs."""
    hashes = np.fromiter(map(zlib.crc32, automaton.words), np.int64, len(automaton.words))
    paths = automaton.paths()
    of = (hashes[paths[:, 0]] * 31 + hashes[paths[:, 1]]) % ranges
    order = np.argsort(of.astype(np.uint16) if ranges < 1 << 16 else of, kind="stable")
    local = np.zeros(len(hashes), np.int64)
    bounds = np.searchsorted(of[order], np.arange(ranges + 1))
    for number in np.flatnonzero(np.diff(bounds)):
        rows = order[bounds[number]:bounds[number + 1]]
        used = np.unique(paths[rows])
        local[used] = np.arange(len(used))
        yield int(number), PhraseAutomaton.from_sorted(
            [automaton.words[i] for i in used], local[paths[rows]], automaton.weights[rows])


def _shards(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of a batch by language, in lists of about ``_SHARD_BYTES``."""
    texts = batch.column("text").cast(pa.large_binary())
    for lang in batch.column("lang").unique().to_pylist():
        held, size = [], 0
        for text in texts.filter(pc.equal(batch.column("lang"), lang)):
            held.append(text.as_py())
            size += len(held[-1])
            if size > _SHARD_BYTES:
                yield lang, held
                held, size = [], 0
        if held:
            yield lang, held


def count_phrases(documents: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, words, count, beginning) of all phrases of one to three frequent enough words.

    ``beginning`` counts the first two words of a phrase of three. The row with an empty phrase
    has the number of words of a range; their sum is that of the language.
    """
    ship_package(documents.sparkSession)
    chars = documents.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    ranges = 1 + chars // _RANGE_CHARS

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, texts in _shards(batch):
                parts = [(number, *part.to_bytes())
                         for number, part in _split_ranges(_sorted_automaton(*phrase_paths(texts)), ranges)]
                numbers, words, values = zip(*parts) if parts else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(parts), pa.string()), pa.array(numbers, pa.int64()),
                     pa.array(words, pa.binary()), pa.array(values, pa.binary())], ["lang", "range", "words", "numbers"])

    def add_up(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        automaton = unite([PhraseAutomaton.from_bytes(*part) for part in zip(parts["words"], parts["numbers"])])
        paths, weights = automaton.paths(), automaton.weights
        begins = np.flatnonzero(np.append(True, (paths[1:, :2] != paths[:-1, :2]).any(axis=1)))
        beginning = np.add.reduceat(weights, begins)
        end = automaton.words.index(_END) if _END in automaton.words else -1
        of = np.repeat(beginning, np.diff(np.append(begins, len(paths))))
        alone = paths[:, 1] == end
        found = [("", 0, int(weights[alone].sum()), None)]
        text = [word.decode() if word != _END else "" for word in automaton.words]
        for i in np.flatnonzero((weights >= least_count) & ~alone & (paths[:, 2] != end)):
            found.append((" ".join(text[w] for w in paths[i]), 3, int(weights[i]), int(of[i])))
        for i, count in zip(begins, beginning):
            if count >= least_count:
                size = 1 if alone[i] else 2
                found.append((" ".join(text[w] for w in paths[i][:size]), size, int(count), None))
        return pd.DataFrame(found, columns=["phrase", "words", "count", "beginning"]).astype(
            {"beginning": "Int64"}).assign(lang=key[0])[["lang", "phrase", "words", "count", "beginning"]]

    return (documents.mapInArrow(build, "lang string, range long, words binary, numbers binary")
            .groupBy("lang", "range").applyInPandas(add_up, "lang string, phrase string, words int, count long, beginning long"))


def mine_collocations(documents: DataFrame, least_count: int = LEAST_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's tightest phrases of two or three words.

    A phrase is cut where its parts, counted ``l`` and ``r``, are least tied: ``score`` is
    1,000,000 a² / (l r), rounded down. A phrase goes if a longer candidate around it occurs at
    least half as often. NULL texts count as empty, a NULL language as ``und``; an empty table
    gives no rows. Other columns are ignored.
    """
    tables = StagedTables(documents.sparkSession)
    counts = tables.stage(count_phrases(documents.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")), least_count),
        "phrase-counts")
    sizes = counts.filter("words = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    found = counts.filter("words > 1").withColumn("_words", F.split("phrase", " "))

    def looked_up(frame: DataFrame, part: Column, name: str) -> DataFrame:
        known = counts.filter("words > 0").select("lang", F.col("phrase").alias("_part"), F.col("count").alias(name))
        return frame.withColumn("_part", part).join(known, ["lang", "_part"], "left").drop("_part")

    def cut(after: int, left: Column, right: Column) -> Column:
        wide = "decimal(14,0)"
        a, l, r = F.col("count").cast(wide), left.cast(wide), right.cast(wide)
        score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), l * r)
        return F.struct(score.alias("score"), F.lit(after).alias("after"), left.alias("l"), right.alias("r"))

    found = looked_up(found, F.col("_words")[0], "_first")
    found = looked_up(found, F.array_join(F.slice("_words", 2, 2), " "), "_rest")
    found = looked_up(found, F.element_at("_words", -1), "_last")
    weakest = F.least(cut(1, F.col("_first"), F.col("_rest")),
                      F.when(F.col("words") == 3, cut(2, F.col("beginning"), F.col("_last"))))
    around = (counts.filter("words = 3").withColumn("_words", F.split("phrase", " "))
              .select("lang", "count", F.explode(F.array(*[F.array_join(F.slice("_words", at, 2), " ") for at in (1, 2)])).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("count").alias("_around")))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return (found.withColumn("_cut", F.when(F.col("words") == 2, cut(1, F.col("_first"), F.col("_last"))).otherwise(weakest))
            .join(around, ["lang", "phrase"], "left")
            .filter(F.col("_around").isNull() | (2 * F.col("_around") < F.col("count")))
            .join(broadcast_if_small(sizes), "lang")
            .select("lang", "phrase", F.col("count").alias("a"), "_cut.l", "_cut.r", "n", "_cut.score")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of all stored documents."""
    return mine_collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
