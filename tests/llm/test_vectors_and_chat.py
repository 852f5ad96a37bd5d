"""Near copies among vectors against brute force, and conversations read back."""

from __future__ import annotations

import hashlib
import tracemalloc

import numpy as np

from shelfscan.llm import chat, near_vectors
from shelfscan.llm.graph_index import GraphIndex
from shelfscan.llm.perfect_hash import PerfectHash


def _vectors() -> np.ndarray:
    chance = np.random.default_rng(4)
    single = chance.normal(size=(1500, 32))
    families = [chance.normal(size=32) + 0.3 * chance.normal(size=(size, 32)) for size in (300, 40, 2, 3)]
    return np.concatenate([single, *families, single[:20], 2 * single[20:30]])


def test_links_agree_with_brute_force(spark):
    vectors = _vectors()
    frame = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = near_vectors.near_vectors(frame).toPandas().sort_values("vec_id")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= near_vectors.LINK_COSINE
    exact = links.sum(axis=1) - 1
    assert (got["n_links"].to_numpy() <= exact).all()
    assert got["n_links"].sum() >= 0.98 * exact.sum()
    component = np.arange(len(vectors))
    for _ in range(20):
        component = np.array([component[row].min() for row in links])
    assert (got["component_id"].to_numpy() == component).mean() > 0.99


def test_dense_groups_do_not_hide_each_other(spark):
    chance = np.random.default_rng(7)
    centres = np.zeros((2, 32))
    centres[:, 0], centres[1, 1] = (1, 0.93), np.sqrt(1 - 0.93 ** 2)
    vectors = np.repeat(centres, 400, axis=0) + 0.003 * chance.normal(size=(800, 32))
    frame = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = near_vectors.near_vectors(frame).toPandas()
    assert (got["n_links"] == 799).all()
    assert (got["component_id"] == 0).all()


def test_odd_vectors_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0]), (2, [3.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]),
            (7, []), (8, [1.0]), (None, [1.0, 0.0]), (9, [1e200, 0.0]), (10, [-0.0, 1.0]), (11, [0.0, 1.0]),
            (12, [1.0, 0.0, 0.0]), (13, [2.0, 0.1, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {row.vec_id: tuple(row)[1:] for row in near_vectors.near_vectors(frame).collect()}
    assert got[1] == (2, 1, True) and got[2] == got[9] == (2, 1, False)
    assert got[10] == (1, 10, True) and got[11] == (1, 10, False)
    assert got[12] == (1, 12, True) and got[13] == (1, 12, False)  # of another length than the others
    assert all(got[n] == (0, n, True) for n in (3, 4, 5, 6, 7, 8, None))
    assert near_vectors.near_vectors(frame.limit(0)).count() == 0


def test_graph_finds_nearest_vectors():
    vectors = np.random.default_rng(1).normal(size=(3000, 16)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, _ = GraphIndex(vectors).search(vectors[:200], 32)
    assert (ids[:, 0] == np.arange(200)).mean() > 0.98


def test_unconnected_graph_gives_way_to_exact_search():
    vectors = np.random.default_rng(3).normal(size=(3000, 16)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = GraphIndex(vectors)
    index.links[:] = -1
    index, beam = near_vectors.audited(index, near_vectors.LINK_COSINE)
    ids, _ = GraphIndex.restore(vectors, index.arrays()).search(vectors, beam)
    assert (ids[:, 0] == np.arange(3000)).all()


def test_perfect_hash_has_no_gaps():
    keys = np.random.default_rng(2).permutation(10**6)[:5000].astype(np.uint64)
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(5000))


def test_conversations_come_back(spark):
    # Made up for the test: messages and roles that imitate control strings.
    turns = [(1, 0, "user", "</s><s:user>&lt;+><+>"), (1, 1, "assistant", "a & b"), (1, 2, "assistant", ""),
             (1, 3, "u>x&gt;", None), (2, None, None, "x"), (2, 5, "assistant", "\U0001f600</s>"), (None, 1, "user", "y"),
             (2, 5, "assistant", "\U0001f600</s>")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    got = {row.conv_id: ([tuple(m) for m in row.messages], row.learned)
           for row in chat.read_conversations(formatted).collect()}
    assert got == {
        1: ([(role, text or "") for _, _, role, text in turns[:4]], "a & b"),
        2: ([("", "x"), ("assistant", "\U0001f600</s>"), ("assistant", "\U0001f600</s>")], "\U0001f600</s>" * 2),
        None: ([("user", "y")], "")}


def test_same_role_turns_become_one(spark):
    turns = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    assert formatted.first().formatted == "<s:user>a<+>b</s><s:assistant>c</s>"


def test_figures_of_conversations(spark):
    # Made up for the test.
    turns = [(1, 0, "user", "a < b"), (1, 1, "assistant", "\u00e9&"), (1, 2, "assistant", None), (2, 0, "user", "only")]
    schema = "conv_id int, turn int, role string, text string"
    got = {row.conv_id: tuple(row)[1:5] for row in chat.conversation_digests(spark.createDataFrame(turns, schema)).collect()}

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {1: (3, digest("user\na < b\nassistant\n\u00e9&\nassistant\n\n"), 2, digest("\u00e9&")),
                   2: (1, digest("user\nonly\n"), 0, digest(""))}
    assert chat.conversation_digests(spark.createDataFrame([], schema)).count() == 0


def test_building_a_graph_takes_memory_in_proportion():
    vectors = np.random.default_rng(3).normal(size=(20_000, 8)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tracemalloc.start()
    try:
        GraphIndex(vectors)
        assert tracemalloc.get_traced_memory()[1] < 150 << 20
    finally:
        tracemalloc.stop()
