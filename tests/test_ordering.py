"""Distributed numbering against a plain sort of the same rows."""

from __future__ import annotations

import random

from shelfscan.operators.ordering import number_in_order, rank_within


def test_number_in_order_matches_sorting(spark):
    rng = random.Random(7)
    keys = rng.sample(range(1_000_000), 3000)
    rows = [(k % 5, k, rng.randint(0, 40)) for k in keys]
    df = spark.createDataFrame(rows, "a int, b bigint, c int").repartition(13)
    got = sorted((r.id, r.a, r.b) for r in number_in_order(df, ["a", "b"], "id", start=5).collect())
    want = [(i + 5, a, b) for i, (a, b, _) in enumerate(sorted(rows))]
    assert got == want


def test_rank_within_groups(spark):
    rng = random.Random(3)
    rows = [(g, s) for g in range(4) for s in rng.sample(range(10_000), 200 + 50 * g)]
    df = spark.createDataFrame(rows, "g int, s bigint").repartition(7)
    got = {(r.g, r.s): r.rank for r in rank_within(df, ["g"], "s", "rank").collect()}
    for g in range(4):
        seqs = sorted(s for gg, s in rows if gg == g)
        assert [got[(g, s)] for s in seqs] == list(range(1, len(seqs) + 1))


def test_empty_input(spark):
    df = spark.createDataFrame([], "a int, b bigint")
    assert number_in_order(df, ["a", "b"]).count() == 0


def test_later_min_matches_brute_force(spark):
    from shelfscan.operators.ordering import later_min_within
    rng = random.Random(5)
    rows = [(g, s, rng.randint(0, 500)) for g in "abc" for s in rng.sample(range(5000), 300)]
    df = spark.createDataFrame(rows, "g string, s bigint, v int").repartition(5)
    got = {(r.g, r.s): r.m for r in later_min_within(df, ["g"], "s", "v", "m").collect()}
    for g, s, _ in rows:
        later = [v for gg, ss, v in rows if gg == g and ss > s]
        assert got[(g, s)] == (min(later) if later else None)


def test_later_min_without_groups(spark):
    from shelfscan.operators.ordering import later_min_within
    rng = random.Random(11)
    rows = [(s, rng.randint(0, 900)) for s in rng.sample(range(20_000), 700)]
    df = spark.createDataFrame(rows, "s bigint, v int").repartition(6)
    got = {r.s: r.m for r in later_min_within(df, [], "s", "v", "m").collect()}
    for s, _ in rows:
        later = [v for ss, v in rows if ss > s]
        assert got[s] == (min(later) if later else None)
