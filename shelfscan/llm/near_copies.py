"""Near copies of documents: an exact Jaccard join over sets of five-word shingles.

Jaccard distance is a metric, and documents link when their sets are at most 0.2 apart.
Unrelated texts, however, are all at distance 1 from each other, so pivot documents alone
cannot tell them apart. Regions are therefore opened in two steps:

1. Every shingle is a pivot of its own, in one order for all documents, frequent shingles
   last. A document belongs to the region of its first shingle, and is copied to the regions
   of the next ones as far as a linked document may lack them (a fifth of its set): two linked
   documents always meet in the region of their first common shingle.
2. Each of these regions elects its smallest document as pivot, and regions with the same
   pivot join into one. Within a region every document is compared with the pivot, then with
   the documents whose distance to the pivot differs by at most 0.2 (triangle inequality),
   except those that are already known to be connected. A large region is dealt into blocks;
   afterwards only documents outside the pivot's component are compared across blocks.

Most regions come from a passage that otherwise different documents share. So the sets follow
only after a first look at profiles: how many shingles a set has in each of many small groups.
Two sets have no more in common than the smaller counts add up to, which rules nearly all
unrelated pairs out and no linked one.

Documents with equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm.batches import expand_ranges, lower_ascii, mix, range_hashes, text_slices, word_bounds
from shelfscan.llm.components import connected_components
from shelfscan.settings import StagedTables, broadcast_if_small, ship_package

SHINGLE_WORDS = 5

# Documents of a region that one task compares at once. Larger regions take more tasks.
BLOCK_DOCUMENTS = 256

# Bytes of each hash that travel. Shingles only have to be told apart within two documents,
# and within the first shingles of all documents, where a mix-up costs one comparison more.
_SET_BYTES = 5
_KEY_BYTES = 6

# A document's profile counts its shingles in groups of about so many.
_PROFILE_GROUP = 4

# Shingles are counted in this many groups to find frequent ones, however large the corpus is.
_COUNT_BITS = 18

# Ids sent to every task at most (8 MB); a larger set of ids is joined by a shuffle.
_BROADCAST_IDS = 1_000_000
_BROADCAST_PLACES = 500_000

# Odd factors, one for each place of a word in a shingle and one for each missing word.
_WORD_FACTORS = np.uint64(1) | np.random.Generator(np.random.PCG64(11)).integers(
    1, 2**63, 2 * SHINGLE_WORDS, dtype=np.uint64)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of every text as 63-bit hashes in rising order, and their number.

    A text of fewer than five words has one shingle, the whole sequence; one without words none.
    """
    rows = len(offsets) - 1
    data = lower_ascii(data)
    starts, ends = word_bounds(data, offsets)
    row = np.searchsorted(offsets, starts, side="right") - 1
    words = np.append(range_hashes(data, starts, ends), np.zeros(SHINGLE_WORDS, np.uint64))
    of = np.append(row, np.full(SHINGLE_WORDS, -1))
    sums = np.zeros(len(row), np.uint64)
    for n in range(SHINGLE_WORDS):
        inside = of[n:n + len(row)] == row
        sums += np.where(inside, words[n:n + len(row)] * _WORD_FACTORS[n], _WORD_FACTORS[SHINGLE_WORDS + n])
    whole = np.ones(len(row), bool)
    whole[1:] = row[1:] != row[:-1]
    whole |= of[SHINGLE_WORDS - 1:SHINGLE_WORDS - 1 + len(row)] == row
    hashes, row = mix(sums[whole]) >> np.uint64(1), row[whole]
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.bincount(row[new], minlength=rows)


def _frequent_groups(documents: DataFrame) -> np.ndarray:
    """Groups of shingles that hold clearly more shingles than the middle one.

    A frequent shingle lifts its group's count over the spread that chance gives the counts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _COUNT_BITS, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                hashes, _ = shingle_sets(data, offsets)
                counts += np.bincount((hashes >> np.uint64(63 - _COUNT_BITS)).astype(np.int64), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())], ["g", "n"])

    totals = (documents.select("text").mapInArrow(count, "g long, n long")
              .groupBy("g").agg(F.sum("n").alias("n")).toPandas())  # at most a row a group
    counts = np.zeros(1 << _COUNT_BITS, np.int64)
    counts[totals["g"].to_numpy(np.int64)] = totals["n"].to_numpy(np.int64)
    middle = np.median(counts)
    return counts > middle + 8 * np.sqrt(middle) + 16


def profile(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes fall in each group. The number of groups is a power of two that
    grows with the set, so that a profile twice as long can be folded to this length."""
    groups = 1 << (max(len(hashes), 64) // _PROFILE_GROUP).bit_length()
    return np.bincount((hashes & np.uint64(groups - 1)).astype(np.int64), minlength=groups).astype(np.uint8)


def _signed(documents: DataFrame, frequent: np.ndarray) -> DataFrame:
    """id, doc_id, n_shingles, a digest of the set in two halves, its profile and first shingles.

    A linked document may lack at most a fifth of the set, so one more shingle is enough for
    both to have one in common.
    """
    packed = np.packbits(frequent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.unpackbits(packed).astype(np.uint64)
        for batch in batches:
            for first_row, data, offsets in text_slices(batch.column("text")):
                hashes, sizes = shingle_sets(data, offsets)
                row = np.repeat(np.arange(len(sizes)), sizes)
                at = np.cumsum(sizes) - sizes
                spread = mix(hashes)
                digests = []
                for values in (spread, mix(spread + np.uint64(1))):
                    sums = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
                    digests.append(pa.array((sums[at + sizes] - sums[at]).view(np.int64), mask=sizes == 0))
                ranked = hashes | (last[(hashes >> np.uint64(63 - _COUNT_BITS)).astype(np.int64)] << np.uint64(63))
                ranked = ranked[np.lexsort((ranked, row))]
                window = np.where(sizes > 0, sizes // 5 + 1, 0)
                keys = (ranked[expand_ranges(at, window)] & np.uint64((1 << 8 * _KEY_BYTES) - 1)).view(np.int64)
                profiles = [profile(hashes[start:start + size]).tobytes() for start, size in zip(at, sizes)]
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(name).slice(first_row, len(sizes)) for name in ("id", "doc_id")),
                    pa.array(sizes, pa.int64()), *digests,
                    pa.array(profiles, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(window)), pa.int32()), pa.array(keys))],
                    ["id", "doc_id", "n_shingles", "digest", "digest2", "profile", "keys"])

    return documents.mapInArrow(
        sign, "id long, doc_id long, n_shingles long, digest long, digest2 long, profile binary, keys array<long>")


def _regions(signed: DataFrame) -> DataFrame:
    """(pivot, id): the documents of every region but the pivot itself, one for equal sets."""
    firsts = (signed.filter("digest IS NOT NULL").groupBy("digest", "digest2")
              .agg(F.min_by(F.struct("id", "keys"), "id").alias("first")))
    placed = firsts.select("first.id", F.explode("first.keys").alias("key"))
    # Nearly all keys are different, so the rows are dealt out by key once, for both steps below.
    # Spark sees that these are the same if both leave out the same rows.
    placed = placed.filter("id IS NOT NULL AND key IS NOT NULL").repartition(int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key")
    pivots = placed.groupBy("key").agg(F.min("id").alias("pivot"), F.max("id").alias("other")).filter("other > pivot")
    return placed.join(pivots.select("key", "pivot"), "key").filter("id > pivot").select("pivot", "id").distinct()


def _with_sets(documents: DataFrame, places: DataFrame) -> DataFrame:
    """The set of each document once for every place (pivot, i, j, probe, component) it takes."""
    wanted = places.groupBy("id").agg(F.collect_list(F.struct("pivot", "i", "j", "probe", "component")).alias("places"))
    # A place takes some 40 bytes, so this bounds what is broadcast, however many a document has.
    rows = documents.join(F.broadcast(wanted) if places.count() <= _BROADCAST_PLACES else wanted, "id")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                hashes, sizes = shingle_sets(data, offsets)
                ends = np.append(0, np.cumsum(_SET_BYTES * sizes)).astype(np.int32)
                packed = np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_SET_BYTES])
                values = pa.Array.from_buffers(
                    pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(packed)])
                places = batch.column("places").slice(first, len(sizes))
                counts = np.diff(places.offsets.to_numpy())
                flat = places.flatten()
                row = pa.array(np.repeat(np.arange(len(sizes)), counts))
                ids = batch.column("id").slice(first, len(sizes)).take(row)
                # A document takes as many places as its region has blocks, so they go out in parts.
                for part in range(0, len(row), 500):
                    yield pa.RecordBatch.from_arrays(
                        [*(column.slice(part, 500) for column in flat.flatten()), ids.slice(part, 500),
                         values.take(row.slice(part, 500))],
                        ["pivot", "i", "j", "probe", "component", "id", "shingles"])

    return rows.select("id", "text", "places").mapInArrow(
        spread, "pivot long, i int, j int, probe boolean, component long, id long, shingles binary")


def _near_in_size(sizes: np.ndarray, size: int) -> np.ndarray:
    """Whether sets of these sizes can have a similarity of 0.8 at all."""
    return 5 * np.minimum(sizes, size) >= 4 * np.maximum(sizes, size)


def region_links(component: np.ndarray, probe: np.ndarray, sizes: np.ndarray, hashes: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all documents of a region that are connected within it.

    Compares each probe with every document of another component, pivot first; a link makes
    two components one. ``hashes`` holds the sets one after the other.
    """
    component = component.copy()
    at = np.cumsum(sizes) - sizes
    order = np.argsort(hashes, kind="stable")
    ranked, document = hashes[order], np.repeat(np.arange(len(sizes)), sizes)[order]
    open_documents = np.ones(len(sizes), bool)
    distance = None
    links = []
    for p in np.flatnonzero(probe):
        others = open_documents & (component != component[p]) & _near_in_size(sizes, sizes[p])
        if distance is not None:
            others &= np.abs(distance - distance[p]) <= 0.2 + 1e-9
        open_documents[p] = False
        if not others.any() and distance is not None:
            continue
        own = hashes[at[p]:at[p] + sizes[p]]
        start = np.searchsorted(ranked, own, side="left")
        shared = np.bincount(document[expand_ranges(start, np.searchsorted(ranked, own, side="right") - start)],
                             minlength=len(sizes))
        union = sizes + sizes[p] - shared
        if distance is None:
            distance = 1 - shared / union
        hits = np.flatnonzero(others & (100 * shared >= 80 * union))
        if len(hits):
            joined, first = np.unique(component[hits], return_index=True)
            links += [(p, hits[n]) for n in first]
            component[np.isin(component, joined)] = component[p]
    return links


_PLACE = ["pivot", "i", "j"]


def _by_region(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of sorted batches, cut only between regions."""
    waiting: list[pa.RecordBatch] = []
    waiting_for = None
    for batch in batches:
        if not len(batch):
            continue
        last_place = [batch.column(name)[len(batch) - 1].as_py() for name in _PLACE]
        in_last = np.logical_and.reduce([batch.column(name).to_numpy() == v for name, v in zip(_PLACE, last_place)])
        start = int(np.argmax(in_last))
        if start or last_place != waiting_for:
            if waiting or start:
                yield pa.Table.from_batches([*waiting, batch.slice(0, start)]).combine_chunks()
            waiting = []
        waiting.append(batch.slice(start))
        waiting_for = last_place
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def _region_bounds(table: pa.Table) -> Iterator[tuple[int, int]]:
    places = np.stack([table.column(name).to_numpy().astype(np.int64) for name in _PLACE])
    starts = np.flatnonzero(np.append(True, (places[:, 1:] != places[:, :-1]).any(axis=0)))
    return zip(starts, np.append(starts[1:], table.num_rows))


def _together(rows: DataFrame) -> DataFrame:
    """Bring the rows of each region block together; its smallest id, the pivot, comes first."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, *_PLACE).sortWithinPartitions(*_PLACE, "id")


def possible_partners(profiles: list[np.ndarray], component: np.ndarray, probe: np.ndarray) -> np.ndarray:
    """Which rows may link with a row of another component, a probe being one of the two.

    Sets that link differ by at most a quarter in size, so their profiles are equally long or
    one is twice as long.
    """
    lengths = np.array([len(p) for p in profiles])
    possible = np.zeros(len(profiles), bool)
    for length in np.unique(lengths):
        rows = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        folded = np.stack([profiles[row].reshape(-1, length).sum(axis=0, dtype=np.int32) for row in rows])
        sizes, own = folded.sum(axis=1), lengths[rows] == length
        for p, row in enumerate(rows):
            if not probe[row]:
                continue
            others = (component[rows] != component[row]) & _near_in_size(sizes, sizes[p])
            others = np.flatnonzero(others if own[p] else others & own)
            if len(others):
                shared = np.minimum(folded[others], folded[p]).sum(axis=1)
                near = others[100 * shared >= 80 * (sizes[others] + sizes[p] - shared)]
                possible[rows[near]] = True
                possible[row] |= len(near) > 0
    return possible


def _worth_comparing(places: DataFrame, signed: DataFrame) -> DataFrame:
    """The places whose document may link with another one there, by their profiles."""
    profiles = signed.filter("digest IS NOT NULL").select("id", "profile")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_region(batches):
            component, probe = (table.column(name).to_numpy() for name in ("component", "probe"))
            values = [np.frombuffer(value.as_buffer(), np.uint8) for value in table.column("profile")]
            kept = np.concatenate([possible_partners(values[start:end], component[start:end], probe[start:end])
                                   for start, end in _region_bounds(table)])
            yield from table.drop_columns(["profile"]).filter(pa.array(kept)).to_batches()

    return _together(places.join(profiles, "id").select(*places.columns, "profile")).mapInArrow(look, places.schema)


def _links(sets: DataFrame) -> DataFrame:
    """(a, b): connecting links of every region block."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_region(batches):
            ids, component, probe = (table.column(name).to_numpy() for name in ("id", "component", "probe"))
            values = table.column("shingles")
            found = []
            for start, end in _region_bounds(table):
                packed = [v.as_py() for v in values.slice(start, end - start)]
                sizes = np.array([len(p) // _SET_BYTES for p in packed])
                hashes = np.zeros((int(sizes.sum()), 8), np.uint8)
                hashes[:, :_SET_BYTES] = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, _SET_BYTES)
                found += [(ids[start + a], ids[start + b]) for a, b in region_links(
                    component[start:end], probe[start:end], sizes, hashes.view("<u8").ravel())]
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return _together(sets).mapInArrow(link, "a long, b long")


def _blocks(count: str) -> Column:
    return F.ceil(F.col(count) / BLOCK_DOCUMENTS).cast("int")


def _dealt(column: str, blocks: str) -> Column:
    return F.pmod(F.xxhash64(column, "pivot"), F.col(blocks)).cast("int")


def _every(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))


def _first_places(regions: DataFrame) -> DataFrame:
    """Deal every region's documents into blocks; the pivot goes to each of them."""
    sizes = regions.groupBy("pivot").agg(F.count(F.lit(1)).alias("n")).select("pivot", _blocks("n").alias("blocks"))
    members = regions.join(sizes, "pivot").select("pivot", _dealt("id", "blocks").alias("i"), "id")
    pivots = sizes.select("pivot", _every("blocks").alias("i"), F.col("pivot").alias("id"))
    return members.union(pivots).select(
        "pivot", "i", F.lit(0).alias("j"), "id", F.lit(True).alias("probe"), F.col("id").alias("component"))


def _outside_places(regions: DataFrame, components: DataFrame, tables: StagedTables) -> DataFrame:
    """In regions of several blocks, bring documents outside the pivot's component together
    with all documents of the region."""
    large = regions.groupBy("pivot").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > BLOCK_DOCUMENTS)
    members = regions.join(large.select("pivot"), "pivot")
    members = members.union(large.select("pivot", F.col("pivot").alias("id")))
    label = F.coalesce("component_id", "id")
    labelled = members.join(components, "id", "left").select("pivot", "id", label.alias("component"))
    heads = labelled.filter("id = pivot").select("pivot", F.col("component").alias("main"))
    labelled = tables.stage(labelled.join(heads, "pivot"), "large-regions")
    sizes = (labelled.groupBy("pivot")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("component") != F.col("main")).alias("outside"))
             .filter("outside > 0")
             .select("pivot", _blocks("n").alias("all_blocks"), _blocks("outside").alias("outside_blocks")))
    placed = labelled.join(sizes, "pivot")
    outside = placed.filter("component != main").select(
        "pivot", _dealt("id", "outside_blocks").alias("i"), _every("all_blocks").alias("j"), "id",
        F.lit(True).alias("probe"), "component")
    inside = placed.select(
        "pivot", _every("outside_blocks").alias("i"), _dealt("id", "all_blocks").alias("j"), "id",
        F.lit(False).alias("probe"), "component")
    return outside.union(inside)


def _row_id() -> Column:
    """Tells rows apart by what they hold, as a doc_id may be missing or occur twice."""
    return F.xxhash64("doc_id", "text")


def _with_first_rows(documents: DataFrame) -> DataFrame:
    """id, doc_id and n_shingles of every row, and ``first``, the first row of its component.

    The row with the smallest doc_id comes first, one without a doc_id last. ``first`` holds
    unnamed, doc_id and id, and is null for a text without shingles.
    """
    spark = documents.sparkSession
    ship_package(spark)
    tables = StagedTables(spark)
    documents = documents.select(_row_id().alias("id"), F.col("doc_id").cast("long"), "text")
    signed = tables.stage(_signed(documents, _frequent_groups(documents)), "shingle-signatures")
    regions = tables.stage(_regions(signed), "regions")
    places = tables.stage(_worth_comparing(_first_places(regions), signed), "places")
    links = tables.stage(_links(_with_sets(documents, places)), "near-links")
    components = connected_components(links)
    outside = tables.stage(
        _worth_comparing(_outside_places(regions, components, tables), signed), "outside-places")
    if not outside.isEmpty():
        more = _links(_with_sets(documents, outside))
        components = connected_components(links.union(more))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "id")
    sets = tables.stage(signed.filter("digest IS NOT NULL").groupBy("digest", "digest2")
                        .agg(F.min("id").alias("id"), F.min(order).alias("own")), "different-sets")
    heads = components.select(F.col("component_id").alias("id"), "component_id").distinct()
    linked = sets.join(components.union(heads), "id").select("id", "component_id", "own")
    firsts = linked.groupBy("component_id").agg(F.min("own").alias("first"))
    groups = tables.stage(
        sets.join(linked.join(firsts, "component_id").select("id", "first"), "id", "left")
        .select("digest", "digest2", F.coalesce("first", "own").alias("first")), "set-components")
    tables.free(regions, places, links, outside, sets)
    return (signed.select("id", "doc_id", "n_shingles", "digest", "digest2")
            .join(groups, ["digest", "digest2"], "left").select("id", "doc_id", "n_shingles", "first"))


def near_copies(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are compared
    by their words in lower case (A-Z only). Two documents link when their sets of different
    five-word shingles have a Jaccard similarity of 0.8 or more. ``component_id`` is the
    smallest doc_id that links lead to. Null and empty texts have no shingles and are linked
    with nothing. Every row is judged by its own text, also if its doc_id is missing or occurs
    twice; ``component_id`` is null if no document of the component has a doc_id.
    """
    return _with_first_rows(documents).select(
        "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """The documents without near copies, with all their columns.

    Of each component the row with the smallest doc_id stays; one without a doc_id stays only if
    no other has one. Rows that are equal in doc_id and text stay or go together.
    """
    dropped = _with_first_rows(documents).filter("id != first.id").select("id").distinct()
    dropped = broadcast_if_small(dropped, _BROADCAST_IDS)
    return documents.join(dropped, _row_id() == dropped["id"], "left_anti")


def label_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``near_copies`` of the stored documents."""
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
