"""Near copies among embeddings: graph indexes per shard, searched by every vector.

Equal vectors are one row throughout. The rows are dealt into shards, and each shard gets a
navigable small-world graph, stored as a file in the shared folder. A shard audits itself:
for a sample of its vectors it searches a vector at the threshold's distance in a random
direction, and doubles the beam until enough of them lead back; if not even the widest beam
finds them, the shard is searched without a graph. Where vectors are so dense that
a beam holds nothing but links, they are gathered in balls and leave the graph, so that they
cannot hide others. Every vector then searches every shard: the graph, with a beam that is
doubled while it is full of links, and all members of each ball near enough to hold a link.
Cosines are verified in double precision before two vectors link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm.components import connected_components
from shelfscan.llm.graph_index import GraphIndex
from shelfscan.llm.token_shards import open_path
from shelfscan.settings import StagedTables, fresh_folder, ship_package

LINK_COSINE = 0.9

# Bytes of a shard's vectors in double precision, at most. A task holds them about four times
# while it builds or searches an index. There are at least four shards.
SHARD_BYTES = 1 << 26
LEAST_SHARDS = 4

AUDIT_VECTORS = 256
AUDIT_RECALL = 0.98
FIRST_BEAM = 16
_AUDIT_BEAM_LIMIT = 512

# Cosines in single precision that may still be links in double precision.
_ROUNDING = 1e-5

# Vectors searched together, and components multiplied at once, at most.
_QUERIES = 4096
_COMPONENTS = 1 << 22


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very large or small components stay finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosines(left: np.ndarray, a: np.ndarray, right: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of the vectors ``left[a]`` with ``right[b]``, pair by pair."""
    cosines, step = np.zeros(len(a)), max(1, _COMPONENTS // left.shape[1])
    for part in range(0, len(a), step):
        cosines[part:part + step] = (left[a[part:part + step]] * right[b[part:part + step]]).sum(axis=1)
    return cosines


def audited(index: GraphIndex, cosine: float) -> tuple[GraphIndex, int]:
    """The index, and the first beam with which enough stored vectors are found from the link
    distance. If none finds enough, an exact index takes the place of the graph."""
    random = np.random.default_rng(len(index.vectors))
    chosen = random.permutation(len(index.vectors))[:AUDIT_VECTORS]
    vectors = index.vectors[chosen]
    away = random.normal(size=vectors.shape)
    away -= (away * vectors).sum(axis=1, keepdims=True) * vectors
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    queries = (cosine * vectors + np.sqrt(1 - cosine ** 2) * away).astype(np.float32)
    wanted = (queries * vectors).sum(axis=1, keepdims=True)
    beam = FIRST_BEAM
    while index.upper is not None:
        if beam > _AUDIT_BEAM_LIMIT:
            return index.without_links(), FIRST_BEAM
        ids, scores = index.search(queries, beam)
        # A beam full of nearer vectors is no miss: the search widens it.
        found = (ids == chosen[:, None]).any(axis=1) | (scores[:, -1:] >= wanted)[:, 0]
        if found.mean() >= AUDIT_RECALL:
            break
        beam *= 2
    return index, beam


def _balls(exact: np.ndarray, crowded: np.ndarray, cosine: float) -> np.ndarray:
    """For each vector a crowded one that it links with, its ball's centre; -1 outside all balls.

    Every crowded vector is in a ball. Few centres are tried at first, as large balls hold many.
    """
    ball = np.full(len(exact), -1)
    waiting, size = np.flatnonzero(crowded), 1
    while len(waiting):
        centres, waiting = waiting[:size], waiting[size:]
        free = np.flatnonzero(ball < 0)
        for part in range(0, len(free), 16_384):
            some = free[part:part + 16_384]
            near = exact[some] @ exact[centres].T >= cosine
            linked = near.any(axis=1)
            ball[some[linked]] = centres[near.argmax(axis=1)[linked]]
        waiting, size = waiting[ball[waiting] < 0], min(2 * size, 256)
    return ball


def divide(index: GraphIndex, exact: np.ndarray, beam: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The group and the part of each vector of a shard.

    A group is the smallest number that a vector reaches by links found in the shard. Parts are
    what searches compare: balls of vectors around one with a beam full of links (numbered
    from the number of vectors on, by their centres), and what the balls leave of each group.
    """
    group = np.arange(len(exact))
    crowded, links = np.zeros(len(exact), bool), []
    for first in range(0, len(exact), _QUERIES):
        ids, scores = index.search(index.vectors[first:first + _QUERIES], beam)
        near = (scores >= cosine - _ROUNDING) & (ids >= 0)
        crowded[first:first + _QUERIES] = near.all(axis=1)
        row, column = np.nonzero(near)
        a, b = (first + row).astype(np.int32), ids[row, column]
        sure = (a != b) & (_cosines(exact, a, exact, b) >= cosine)
        links.append(np.stack([a[sure], b[sure]]))
    ball = _balls(exact, crowded, cosine)
    inside = np.flatnonzero(ball >= 0)
    a, b = np.concatenate([*links, np.stack([inside, ball[inside]]).astype(np.int32)], axis=1)
    while True:
        least = group.copy()
        np.minimum.at(least, a, group[b])
        np.minimum.at(least, b, group[a])
        least = least[least]
        if (least == group).all():
            return group, np.where(ball >= 0, ball + len(exact), group)
        group = least


def reached_parts(index: GraphIndex, exact: np.ndarray, part_of: np.ndarray, queries: np.ndarray, beam: int,
                  cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, part) for all parts of a shard that a query may link with.

    ``index`` holds the vectors outside balls. A beam that is full of links may hide more of
    them, so it is doubled. A ball is left out only if its centre is more than twice the link
    angle away, since then no vector in it can link.
    """
    pairs, rest = [np.zeros((0, 2), np.int64)], np.arange(len(queries))
    single = queries.astype(np.float32)
    outside = np.flatnonzero(part_of < len(exact))
    while len(rest) and len(outside):
        ids, scores = index.search(single[rest], beam)
        near = (scores >= cosine - _ROUNDING) & (ids >= 0)
        full = near.all(axis=1) & (ids.shape[1] < len(outside))
        row, column = np.nonzero(near & ~full[:, None])
        a, b = rest[row], outside[ids[row, column]]
        sure = _cosines(queries, a, exact, b) >= cosine
        pairs.append(np.unique(np.stack([a[sure], part_of[b[sure]]], axis=1), axis=0))
        rest, beam = rest[full], beam * 2
    balls = np.unique(part_of[part_of >= len(exact)])
    centres = exact[balls - len(exact)].astype(np.float32)
    step = max(1, 4_000_000 // max(1, len(balls)))
    for first in range(0, len(queries) if len(balls) else 0, step):
        q, ball = np.nonzero(single[first:first + step] @ centres.T >= 2 * cosine ** 2 - 1 - _ROUNDING)
        pairs.append(np.stack([q + first, balls[ball]], axis=1))
    found = np.unique(np.concatenate(pairs), axis=0)
    return found[:, 0], found[:, 1]


def count_links(exact: np.ndarray, copies: np.ndarray, part_of: np.ndarray, queries: np.ndarray, q: np.ndarray,
                p: np.ndarray, cosine: float) -> np.ndarray:
    """How many rows each query ``q`` links with in the part ``p``; every member is compared."""
    counts = np.zeros(len(q), np.int64)
    members = np.argsort(part_of, kind="stable")
    starts, ends = (np.searchsorted(part_of[members], p, side=side) for side in ("left", "right"))
    alone = np.flatnonzero(ends - starts == 1)
    member = members[starts[alone]]
    counts[alone] = (_cosines(queries, q[alone], exact, member) >= cosine) * copies[member]
    order = np.flatnonzero(ends - starts > 1)
    order = order[np.argsort(p[order], kind="stable")]
    for pairs in np.split(order, np.flatnonzero(np.diff(p[order])) + 1):
        for some in range(0, len(pairs), 256):
            who = pairs[some:some + 256]
            for first in range(starts[who[0]], ends[who[0]], 4096):
                inside = members[first:min(first + 4096, ends[who[0]])]
                counts[who] += (queries[q[who]] @ exact[inside].T >= cosine) @ copies[inside]
    return counts


def _read(batches: Iterator[pa.RecordBatch], *columns: str) -> tuple[np.ndarray, ...]:
    """The columns of all rows, and their vectors at length 1; none if there are no rows.

    Each batch is dropped once it is read, so that the vectors are not held twice as Arrow data.
    """
    parts = [(*(batch.column(name).to_numpy().copy() for name in columns),
              _unit(batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)))
             for batch in batches if len(batch)]
    return tuple(np.concatenate(values) for values in zip(*parts))


def _build_shards(vectors: DataFrame, shards: int, folder: str, cosine: float) -> DataFrame:
    """Write an index file for every shard; returns their paths."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _read(batches, "id", "copies")
        if not rows:
            return
        order = np.random.default_rng(len(rows[0])).permutation(len(rows[0]))
        ids, copies, exact = (values[order] for values in rows)
        del rows
        index, beam = audited(GraphIndex(exact.astype(np.float32)), cosine)
        group, part_of = divide(index, exact, beam, cosine)
        outside = part_of < len(exact)
        if not outside.all():
            index, beam = audited(GraphIndex(exact[outside].astype(np.float32)), cosine)
        task = TaskContext.get()
        path = f"{folder}/graph-{task.partitionId():06d}-{task.taskAttemptId()}.npz"
        system, name = open_path(path)
        system.create_dir(name.rsplit("/", 1)[0])
        with system.open_output_stream(name) as out:
            np.savez(out, ids=ids, copies=copies, exact=exact, group=group, part_of=part_of, beam=beam,
                     **index.arrays())
        yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    return vectors.repartition(shards, "id").mapInArrow(build, "path string")


def _search_shard(path: str, ids: np.ndarray, queries: np.ndarray, cosine: float) -> Iterator[pa.RecordBatch]:
    system, name = open_path(path)
    with system.open_input_file(name) as source:
        stored = dict(np.load(source))
    exact, group, part_of, copies = (stored[name] for name in ("exact", "group", "part_of", "copies"))
    index = GraphIndex.restore(exact[part_of < len(exact)].astype(np.float32), stored)
    places = np.argsort(stored["ids"])
    for first in range(0, len(ids), _QUERIES):
        some, vectors = ids[first:first + _QUERIES], queries[first:first + _QUERIES]
        q, p = reached_parts(index, exact, part_of, vectors, int(stored["beam"]), cosine)
        linked = count_links(exact, copies, part_of, vectors, q, p, cosine)
        q, p, linked = q[linked > 0], p[linked > 0], linked[linked > 0]
        counts = np.zeros(len(some), np.int64)
        np.add.at(counts, q, linked)
        # A vector that is stored in this shard has found itself.
        at = places[np.minimum(np.searchsorted(stored["ids"], some, sorter=places), len(places) - 1)]
        parts = 2 * len(exact)
        own = (stored["ids"][at] == some) & np.isin(np.arange(len(some)) * parts + part_of[at], q * parts + p)
        counts[own] -= copies[at[own]]
        # The number of a ball's centre, or of a group, is that of a vector in the group.
        q, g = np.divmod(np.unique(q * len(exact) + group[p % len(exact)]), len(exact))
        ends = np.searchsorted(q, np.arange(len(some) + 1))
        groups = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(stored["ids"][g], pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts), groups], ["id", "n", "groups"])


def _search_shards(vectors: DataFrame, paths: list[str], cosine: float) -> DataFrame:
    """For every vector: how many rows it links with, and one id for each group of a shard
    that it reaches. A vector also reaches its own group, so groups need no other links."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _read(batches, "id")
        for path in paths if rows else []:
            yield from _search_shard(path, *rows, cosine)

    return vectors.mapInArrow(search, "id long, n long, groups array<long>")


def near_vectors(embeddings: DataFrame, cosine: float = LINK_COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row.

    ``embeddings`` needs ``vec_id`` and ``embedding`` (an array of numbers); other columns are
    ignored. Rows link when their cosine is at least ``cosine`` (above 0).
    ``n_links`` counts the other rows found to link directly, ``component_id`` is the smallest vec_id that links lead to, and
    ``kept`` marks the rows that bear it. A vector that is null, empty, zero, or has
    a null or non-finite component links with nothing; others link with those of their length. A row without
    a vec_id links with nothing either and is kept.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    tables = StagedTables(spark)
    vector = F.col("embedding").cast("array<double>")
    sound = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(vector, lambda x: x != 0))
    # Adding 0.0 turns -0.0 into 0.0, so that equal vectors are grouped together.
    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.when(sound & F.col("vec_id").isNotNull(), F.transform(vector, lambda x: x + 0.0))
        .alias("embedding"))
    rows = tables.stage(rows.withColumn("digest", F.sha2(F.to_json("embedding"), 256)), "vectors")
    # A corpus has one length of vectors, or a few from different models.
    lengths = [row.n for row in rows.select(F.size("embedding").alias("n")).filter("n > 0").distinct().orderBy("n").collect()]
    groups = None
    for length in lengths:
        found = _linked(rows.filter(F.size("embedding") == length), length, cosine, tables)
        groups = found if groups is None else groups.union(found)
    if groups is None:
        groups = spark.createDataFrame([], "digest string, n_links long, component_id long")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "digest").join(groups, "digest", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def _linked(rows: DataFrame, length: int, cosine: float, tables: StagedTables) -> DataFrame:
    """(digest, n_links, component_id) of every different vector, all of one length."""
    spark = rows.sparkSession
    different = tables.stage(
        rows.groupBy("digest")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")),
        "different-vectors")
    shards = max(LEAST_SHARDS, -(-different.count() * length * 8 // SHARD_BYTES))
    built = tables.stage(
        _build_shards(different.select("id", "copies", "embedding"), shards, fresh_folder(spark, "graphs"), cosine),
        "graph-paths")
    paths = sorted(row["path"] for row in built.collect())  # a path a shard
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = tables.stage(_search_shards(
        different.select("id", "embedding").repartition(partitions, "id"), paths, cosine), "vector-links")
    components = connected_components(found.select("id", F.explode("groups").alias("other")))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = tables.stage(
        different.select("id", "copies", "digest").join(counts, "id", "left").join(components, "id", "left")
        .select("digest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component_id", "id").alias("component_id")), "vector-groups")
    tables.free(different, built, found)
    return groups


def label_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``near_vectors`` of the stored embeddings."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
