"""Personal data in texts: addresses and numbers by their form, and words that give them away.

Email addresses, IP addresses, card and phone numbers are the protected entities. A word can
reveal one without being part of it, as a name beside an email address does. How much a word
near an entity tells about it comes from the corpus: the pointwise mutual information of the
two, as a share of all the information that the entity carries. Words above a limit are
sanitised with the entity.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscan.settings import StagedTables, ship_package

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

# Words on each side of an entity that may reveal it.
NEAR_WORDS = 8
# A word reveals an entity from this share of its information on, if it stands near it in at
# least so many different contexts. Copies of a passage are one context.
LEAST_DISCLOSURE = 0.9
LEAST_CONTEXTS = 3

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")
# Characters searched for the words near an entity.
_REACH = 200
_HELD_WORDS = 300_000


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a local part, ``@`` and a domain with a dot, in time linear in the text."""
    done = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            yield start, domain.end()
            done = domain.end()


def _is_ip(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))


def _is_card(found: str) -> bool:
    digits = [int(c) for c in found if c not in " -"]
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (d * 2 - 9 * (d > 4) for d in digits[-2::-2])
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(c.isdigit() for c in found) <= 15


def entity_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every protected entity, by kind and then by place."""
    spans = [("email", *span) for span in _emails(text)] if "@" in text else []
    for kind, pattern, holds in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        spans += [(kind, *match.span()) for match in pattern.finditer(text) if holds(match.group())]
    return spans


def _near_words(text: str, start: int, end: int, covered: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
    """The whole words around a span that no entity covers, with their places."""
    first, last = max(0, start - _REACH), min(len(text), end + _REACH)
    words = [match.span() for match in _WORD.finditer(text, first, last)]
    if words and words[0][0] == first > 0 and _WORD.match(text[first - 1]):
        words.pop(0)
    if words and words[-1][1] == last < len(text) and _WORD.match(text[last]):
        words.pop()

    def free(word: tuple[int, int]) -> bool:
        at = bisect_right(covered, (word[1] - 1, len(text))) - 1
        return at < 0 or covered[at][1] <= word[0]

    before = [word for word in words if word[1] <= start and free(word)][-NEAR_WORDS:]
    after = [word for word in words if word[0] >= end and free(word)][:NEAR_WORDS]
    return [(_lower(text[a:b]), a, b) for a, b in before + after]


def _lower(word: str) -> str:
    return word.encode().lower().decode()  # only A-Z, as in the counts


def _merged(spans: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """The covered stretches of a text, apart and in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted((start, end) for _, start, end in spans):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


# One table of three kinds of rows: every document with its entities, every word near an entity
# (and the entity itself, without a word), and how often words occur.
_SCANNED = T.StructType([
    T.StructField("row", T.LongType()), T.StructField("doc_id", T.LongType()), T.StructField("base", T.StringType()), T.StructField("entity", T.StringType()),
    T.StructField("term", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
    T.StructField("context", T.LongType()), T.StructField("count", T.LongType())])


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words: Counter = Counter()

    def counted() -> pa.RecordBatch:
        rows = [(None, None, None, None, word.decode(), None, None, None, count) for word, count in words.items()]
        words.clear()
        return _batch(rows)

    for batch in batches:
        found = []
        for row, doc_id, value in zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("text")):
            text = value.as_py() or ""
            words.update(_WORD_BYTES.findall(text.encode().lower()))
            spans = entity_spans(text)
            found.append((row, doc_id, ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans), *[None] * 6))
            covered = _merged(spans) if spans else []
            for kind, start, end in spans:
                entity = f"{kind}:{text[start:end]}"
                near = _near_words(text, start, end, covered)
                context = zlib.crc32(" ".join(word for word, _, _ in near).encode())
                found.append((row, None, None, entity, None, None, None, context, 1))
                found += [(row, None, None, entity, word, a, b, context, 1) for word, a, b in near]
        yield _batch(found)
        if len(words) > _HELD_WORDS:
            yield counted()
    yield counted()


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_SCANNED)
    kinds = {"long": pa.int64(), "bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kinds[field.dataType.simpleString()]) for column, field in zip(columns, _SCANNED)], _SCANNED.names)


def revealing_terms(scanned: DataFrame, least_disclosure: float = LEAST_DISCLOSURE,
                    least_contexts: int = LEAST_CONTEXTS) -> DataFrame:
    """(entity, term, disclosure) of words that tell enough about an entity that they stand near.

    With p(e) the share of an entity among all words, and p(e|t) how often a word has it nearby,
    the disclosure is log(p(e|t) / p(e)) / log(1 / p(e)): 1 for a word found only near it.
    """
    near = scanned.filter("entity IS NOT NULL").groupBy("entity", "term", "context").agg(F.sum("count").alias("times"))
    pairs = near.groupBy("entity", "term").agg(F.sum("times").alias("together"), F.count(F.lit(1)).alias("contexts"))
    entities = pairs.filter("term IS NULL").select("entity", F.col("together").alias("entity_count"))
    words = scanned.filter("entity IS NULL AND term IS NOT NULL").groupBy("term").agg(F.sum("count").alias("word_count"))
    total = words.agg(F.sum("word_count")).first()[0] or 0
    share = F.least(F.lit(1.0), F.col("together") / F.col("word_count"))
    disclosure = 1 + F.log(share) / F.log(F.lit(total) / F.col("entity_count"))
    return (pairs.filter((F.col("contexts") >= least_contexts) & F.col("term").isNotNull())
            .join(words, "term").join(entities.filter(F.col("entity_count") < total), "entity")
            .select("entity", "term", disclosure.alias("disclosure")).filter(F.col("disclosure") >= least_disclosure))


def find_personal_data(documents: DataFrame, least_disclosure: float = LEAST_DISCLOSURE,
                       least_contexts: int = LEAST_CONTEXTS) -> DataFrame:
    """(row, doc_id, base, spans) for every row of ``documents``.

    ``documents`` has ``doc_id``, ``text`` and ``row``, a number that no other row has.
    ``base`` lists the protected entities as ``kind:start:end``, joined by commas, ``spans`` the
    revealing words after them. Both are empty for a NULL or empty text. Offsets count
    characters, the end excluded.
    """
    ship_package(documents.sparkSession)
    scanned = StagedTables(documents.sparkSession).stage(
        documents.select("row", F.col("doc_id").cast("long"), "text").mapInArrow(_scan_batches, _SCANNED), "personal-data")
    revealing = revealing_terms(scanned, least_disclosure, least_contexts).select("entity", "term")
    # As many words as stand near the entities of one document.
    terms = (scanned.filter("entity IS NOT NULL AND term IS NOT NULL").join(revealing, ["entity", "term"])
             .groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_terms")))
    listed = F.transform("_terms", lambda span: F.concat_ws(":", F.lit(TERM), span["start"], span["end"]))
    return (scanned.filter("base IS NOT NULL").select("row", "doc_id", "base").join(terms, "row", "left")
            .select("row", "doc_id", "base", F.concat_ws(",", F.when(F.col("base") != "", F.col("base")), listed).alias("spans")))


def _sanitised(text: str | None, spans: str) -> str | None:
    """Entities become their kind, names and codes a general word; other revealing words go."""
    if not spans:
        return text
    found = [(kind, int(start), int(end)) for kind, start, end in (span.split(":") for span in spans.split(","))]
    parts, done = [], 0
    for kind, start, end in sorted(found, key=lambda span: (span[1], -span[2])):
        if start < done:  # part of a longer span
            parts, done = parts, max(done, end)
            continue
        word = text[start:end]
        general = "code" if any(map(str.isdigit, word)) else "name" if word[0].isupper() else ""
        label = general if kind == TERM else kind
        parts += [text[done:start], f"[{label}]" if label else ""]
        done = end
    return "".join([*parts, text[done:]])


def sanitise(documents: DataFrame, least_disclosure: float = LEAST_DISCLOSURE,
             least_contexts: int = LEAST_CONTEXTS) -> DataFrame:
    """``documents`` with personal data generalised or removed from ``text``.

    All columns and rows stay, repeated ones too. NULL texts stay NULL. The documents are staged
    once, so that both passes see the same rows.
    """
    numbered = StagedTables(documents.sparkSession).stage(
        documents.select(F.monotonically_increasing_id().alias("_row"), F.struct("*").alias("_document")), "documents")
    found = find_personal_data(numbered.select(F.col("_row").alias("row"), F.lit(None).alias("doc_id"), "_document.text"), least_disclosure, least_contexts)
    clean = F.pandas_udf(lambda texts, spans: pd.Series([*map(_sanitised, texts, spans)], dtype=object), T.StringType())
    return (numbered.join(found.select(F.col("row").alias("_row"), F.col("spans").alias("_spans")), "_row")
            .select(*[clean("_document.text", "_spans").alias(name) if name == "text" else F.col("_document")[name].alias(name)
                      for name in documents.columns]))


def personal_data_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was found in every stored document: counts, a digest of the entities, and all spans."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_personal_data(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"))
    return found.select(
        "doc_id", *[F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2("base", 256).alias("base_sha256"), "spans")
