"""Exact and near copies of documents, against SQL and brute force."""

from __future__ import annotations

import random
import re

import pytest
from conftest import duck_rows, spark_rows

from shelfscan.llm import exact_copies, near_copies
from shelfscan.llm.batches import SLICE_BYTES
from shelfscan.llm.components import connected_components
from shelfscan.settings import StagedTables

SCHEMA = "doc_id long, text string"
ODD = [(1, None), (2, ""), (3, " \n"), (4, "a b"), (5, "ab"), (5, "ab"), (6, "A  b c"), (None, "ab"), (7, "a b c d e"),
       (8, "é \U0001f600")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_copies_agree_with_sql(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    got = spark_rows(exact_copies.label_exact_copies(spark, tables_dir))
    assert got == duck_rows(exact_copies.EXACT_COPIES_SQL, tables_dir)


def test_exact_copies_of_odd_rows(spark):
    rows = exact_copies.exact_copies(spark.createDataFrame(ODD, SCHEMA)).collect()
    assert len(rows) == len(ODD)
    kept = {row.doc_id: (row.keep_id, row.group_size) for row in rows}
    assert kept[1] == kept[2] == kept[3] == (3, 3)  # the longest of the empty texts
    assert kept[5] == kept[None] == (4, 4)
    assert kept[8] == (8, 1)


def test_drop_exact_copies_keeps_one_row_and_all_columns(spark):
    frame = spark.createDataFrame([(*row, "x", 1) for row in ODD], f"{SCHEMA}, digest string, possible int")
    left = exact_copies.drop_exact_copies(frame)
    assert left.columns == frame.columns
    assert sorted(row.doc_id for row in left.collect()) == [3, 4, 6, 7, 8]


def test_small_filter_changes_nothing(spark, monkeypatch):
    frame = spark.createDataFrame([(n, f"text {n % 70}") for n in range(100)], SCHEMA)
    full = spark_rows(exact_copies.exact_copies(frame))
    monkeypatch.setattr(exact_copies, "MAX_FILTER_BITS", 8)
    assert spark_rows(exact_copies.exact_copies(frame)) == full


def test_filter_grows_with_repeated_texts_only(spark, monkeypatch):
    """With a filter far too small for all rows, unique ones still pass straight through."""
    monkeypatch.setattr(exact_copies, "MAX_FILTER_BITS", 1 << 15)
    for n_rows in (2_000, 50_000):
        texts = spark.range(n_rows).selectExpr("id AS doc_id", "concat('text ', greatest(id, 20)) AS text")
        digests = exact_copies._digested(texts)
        possible = exact_copies._look_up(digests, digests, StagedTables(spark)).filter("possible").count()
        assert 21 <= possible <= 21 + n_rows / 100


def test_near_copies_of_texts_longer_than_a_slice(spark):
    chance = random.Random(3)
    words = [f"w{chance.randrange(10**6)}" for _ in range(120_000)]
    texts = [" ".join(words), " ".join(words[:70_000] + ["other"] + words[70_001:]), " ".join(words[:90_000])]
    assert min(map(len, texts)) > SLICE_BYTES
    rows = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == {
        0: (len(_shingles(texts[0])), 0), 1: (len(_shingles(texts[1])), 0), 2: (len(_shingles(texts[2])), 2)}


def _shingles(text: str | None) -> frozenset:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [word for word in re.split(r"[\x20\x09-\x0D]+", lowered) if word]
    return frozenset(tuple(words[n:n + 5]) for n in range(max(1, len(words) - 4))) if words else frozenset()


def _components(pairs, ids) -> dict:
    group = {i: i for i in ids}
    for _ in ids:
        before = dict(group)
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group
    return group


def _brute_force(rows) -> list[tuple]:
    sets = {doc_id: _shingles(text) for doc_id, text in rows}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = _components(pairs, sets)
    return sorted((doc_id, len(sets[doc_id]), group[doc_id]) for doc_id in sets)


def _made_up_documents() -> list[tuple]:
    """Families of edited copies, and unrelated texts that share one passage."""
    chance = random.Random(3)
    words = [f"w{n}" for n in range(300)]
    texts = []
    for _ in range(4):
        base = chance.choices(words, k=110)
        for _ in range(30):
            copy = list(base)
            for _ in range(chance.randint(0, 5)):
                copy[chance.randrange(len(copy))] = chance.choice(words)
            texts.append(" ".join(copy))
    passage = " ".join(chance.choices(words, k=60))
    texts += [" ".join(chance.choices(words, k=size)) + " " + passage for size in [70] * 30 + [3] * 20]
    texts += ["", None, "a b", "A  b", "a b c d e", "x", "É a b c d e f"]
    chance.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [256, 5])
def test_near_copies_agree_with_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_DOCUMENTS", block)
    rows = _made_up_documents()
    got = near_copies.near_copies(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect())) == _brute_force(rows)


def test_words_that_only_look_alike_do_not_link(spark):
    """Two made-up words whose polynomial hashes modulo a power of two are equal."""
    words = ["".join("ab"[(n.bit_count() + first) % 2] for n in range(1024)) for first in (0, 1)]
    rows = near_copies.near_copies(spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")).collect()
    assert {row.component_id for row in rows} == {0, 1}


def test_near_copies_of_odd_rows(spark):
    rows = near_copies.near_copies(spark.createDataFrame(ODD, SCHEMA)).collect()
    assert len(rows) == len(ODD)
    by_text = {row.doc_id: row.component_id for row in rows}
    assert by_text[None] == 5 and by_text[1] == 1 and by_text[2] == 2


def test_drop_near_copies_keeps_columns_and_one_of_each_group(spark):
    rows = _made_up_documents()
    frame = spark.createDataFrame([(*row, 0) for row in rows], f"{SCHEMA}, component_id int")
    left = near_copies.drop_near_copies(frame)
    assert left.columns == frame.columns
    assert sorted(row.doc_id for row in left.collect()) == sorted({group for *_, group in _brute_force(rows)})


def test_rows_are_judged_by_their_own_text(spark):
    """A doc_id that occurs twice, or none at all, neither drops a unique text nor keeps a copy."""
    text = " ".join(f"w{n}" for n in range(60))
    rows = [(1, text), (2, f"{text} more"), (2, "a text of its own"), (None, f"{text} again"), (None, "another text")]
    frame = spark.createDataFrame([(*row, n) for n, row in enumerate(rows)], f"{SCHEMA}, id int")
    components = {(row.doc_id, row.n_shingles): row.component_id for row in near_copies.near_copies(frame).collect()}
    assert components == {(1, 56): 1, (2, 57): 1, (2, 1): 2, (None, 57): 1, (None, 1): None}
    assert sorted(row.id for row in near_copies.drop_near_copies(frame).collect()) == [0, 2, 4]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_copies.exact_copies(empty).count() == 0
    assert exact_copies.drop_exact_copies(empty).count() == 0
    assert near_copies.near_copies(empty).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(10, 40)] + [(100, n) for n in range(101, 150)] + [(5, 5), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {n: 10 for n in range(11, 41)} | {n: 100 for n in range(101, 150)}


def test_first_shingles_are_dealt_out_once(spark, capsys):
    signed = spark.createDataFrame([(1, 1, 1, [5, 6]), (2, 2, 2, [6, 7])], "id long, digest long, digest2 long, keys array<long>")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        regions = near_copies._regions(signed)
        regions.explain()
        assert [tuple(row) for row in regions.collect()] == [(1, 2)]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    steps = [line.lstrip(" :+-") for line in capsys.readouterr().out.splitlines()]
    assert sum(step.startswith("Exchange hashpartitioning(key#") for step in steps) == 1
