"""Near-duplicate detection with MinHash signatures.

1. Each text's set of word shingles is reduced to minima under many universal
   hash functions. Texts with equal sets are collapsed to one representative.
2. Bands of minima put similar sets into common buckets. Each bucket links its
   members to its smallest one, and links whose signatures disagree too much are
   dropped. Members that this leaves in different components are then compared with
   each other. The components of all links are clusters: two sets above the
   threshold end up in the same one.
3. Within a cluster, full shingle sets are compared, and only as many links are
   kept as are needed to connect what belongs together. A large cluster is cut
   into blocks. Each is compared within itself and with a few common pivots. Only
   sets that this leaves apart from the rest are compared with the other blocks.
4. The components of the confirmed links are the groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.frames import own_columns, saved, sized
from panelcast.llm.text import Texts, in_pieces, mix, shingle_sets
from panelcast.session import ship_package

MINIMA = 128
BAND = 4
#: Share of equal minima below which two sets aren't put into one cluster. At a true
#: similarity of 0.75, 128 minima fall this low less than once in 10**9 pairs.
CLUSTER_SHARE = 0.45
#: Shingles that a task compares at once.
BLOCK_SHINGLES = 2_000_000
#: Texts that a task compares at once.
BLOCK_TEXTS = 1000
#: Sets of a large cluster that each of its blocks is compared with.
PIVOTS = 4
#: Signatures that a task holds at once.
HELD_SIGNATURES = 50_000
_STRIP = 1 << 14

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 2**31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _rng.integers(0, 2**32, MINIMA, dtype=np.uint32)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function over a set of shingles."""
    out = np.full(MINIMA, 2**32 - 1, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 2048):
        hashed = _FACTORS[:, None] * values[None, at:at + 2048] + _OFFSETS[:, None]
        np.minimum(out, hashed.min(axis=1), out=out)
    return out


def _sketch(texts: Texts) -> pa.StructArray:
    sizes = np.zeros(texts.count, dtype=np.int64)
    totals = np.zeros((texts.count, 2), dtype=np.uint64)
    signatures = np.zeros((texts.count, MINIMA), dtype=np.uint32)
    for i, s in enumerate(shingle_sets(texts)):
        sizes[i] = len(s)
        if len(s):
            totals[i] = s.sum(), mix(s).sum()
            signatures[i] = minima(s)
    keys = np.zeros((texts.count, MINIMA // BAND), dtype=np.uint64)
    for k in range(BAND):
        keys = mix(keys + signatures[:, k::BAND] + np.uint64(1))
    keys = mix(keys ^ np.arange(MINIMA // BAND, dtype=np.uint64))
    offsets = pa.array(np.arange(texts.count + 1, dtype=np.int32) * (MINIMA // BAND))
    short = (signatures >> np.uint32(16)).astype("<u2")
    return pa.StructArray.from_arrays(
        [pa.array(sizes), pa.array(totals[:, 0].view(np.int64)), pa.array(totals[:, 1].view(np.int64)),
         pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64))),
         pa.array([row.tobytes() for row in short], pa.binary())],
        ["n_shingles", "set_hash", "set_hash2", "bands", "signature"])


def sketched(text: Column) -> Column:
    """Set size, set hashes, band keys and signature of each text."""
    kind = "n_shingles long, set_hash long, set_hash2 long, bands array<long>, signature binary"

    @F.arrow_udf(kind)
    def run(texts: pa.Array) -> pa.Array:
        parts = [_sketch(Texts(p)) for p in in_pieces(texts)]
        return pa.concat_arrays(parts) if parts else _sketch(Texts(texts))

    return run(text.cast("string"))


def _equal_share(a: Column, b: Column) -> Column:
    """Share of equal minima of two signatures, the estimate of their sets' similarity."""
    @F.arrow_udf("double")
    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        one, two = (np.frombuffer(b"".join(x.to_pylist()), "<u2").reshape(-1, MINIMA) for x in (a, b))
        return pa.array((one == two).mean(axis=1) if len(one) else np.zeros(0))

    return run(a, b)


def _shingles(text: Column) -> Column:
    """The sorted 64-bit hashes of a text's shingles as bytes."""
    @F.arrow_udf("binary")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for p in in_pieces(texts) for s in shingle_sets(Texts(p))], pa.binary())

    return run(text.cast("string"))


class _Forest:
    """Which of some items are already connected."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.root(i), self.root(j)
        self.up[max(i, j)] = min(i, j)
        return i != j


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each set with the later ones, from bit sets of shared members."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, member, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    pick = times[member] > 1
    owner, member = owner[pick], shared[member[pick]]
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.int64)
    wide = int(member[-1]) + 1 if len(member) else 0
    for low in range(0, wide, _STRIP):
        a, b = np.searchsorted(member, (low, low + _STRIP))
        flags = np.zeros((len(sets), -(-min(_STRIP, wide - low) // 64) * 64), dtype=np.uint8)
        flags[owner[a:b], member[a:b] - low] = 1
        bits = np.packbits(flags, axis=1).view(np.uint64)
        for i in range(len(sets) - 1):
            out[i, i + 1:] += np.bitwise_count(bits[i] & bits[i + 1:]).sum(axis=1, dtype=np.int64)
    return out


def links_within(sets: list[np.ndarray], block: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets whose similarity reaches ``percent``.

    With two blocks, only pairs across them are compared.
    """
    sizes = np.array([len(s) for s in sets])
    across = block.min() != block.max()
    forest = _Forest(len(sets))
    if len(sets) > 24:
        common = _overlaps(sets)
        for i in range(len(sets) - 1):
            total = sizes[i] + sizes[i + 1:] - common[i, i + 1:]
            near = 100 * common[i, i + 1:] >= percent * total
            if across:
                near &= block[i + 1:] != block[i]
            for j in np.flatnonzero(near) + i + 1:
                if forest.join(i, int(j)):
                    yield i, int(j)
        return
    for i in range(len(sets) - 1):
        for j in range(i + 1, len(sets)):
            if (across and block[i] == block[j] or forest.root(i) == forest.root(j)
                    or 100 * min(sizes[i], sizes[j]) < percent * max(sizes[i], sizes[j])):
                continue
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                forest.join(i, j)
                yield i, j


def _alike_across(cells: pa.Table) -> set[tuple[int, int]]:
    """Pairs of components with members that look alike, one of them ``asked``, in a common cell."""
    cells = cells.sort_by("cell")
    cell, ids, component, asked, apart = (cells[c].to_numpy() for c in ("cell", "id", "component", "asked", "apart"))
    signatures = np.frombuffer(b"".join(cells["signature"].to_pylist()), "<u2").reshape(-1, MINIMA)
    found = set()
    for rows in np.split(np.arange(len(cell)), np.flatnonzero(np.diff(cell)) + 1):
        held = rows[~asked[rows]]
        for i in rows[asked[rows]]:
            # two sets that are both asked meet twice
            others = held[(component[held] != component[i]) & (~apart[held] | (ids[held] > ids[i]))]
            equal = np.count_nonzero(signatures[others] == signatures[i], axis=1)
            found.update((int(component[i]), int(c)) for c in np.unique(component[others[equal >= CLUSTER_SHARE * MINIMA]]))
    return found


def _links_across(sketches: DataFrame, members: DataFrame, components: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between components whose members share a bucket and look alike.

    In each bucket, the sets outside its largest component are compared with all others.
    Both sides are cut into blocks, and each pair of blocks is a cell of its own.
    """
    placed = saved(members.join(sized(components), F.col("id") == F.col("node"), "left")
                   .select("bucket", "id", F.coalesce("component", "id").alias("component")), "near-buckets")
    mixed = (placed.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket")
             .agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main"))
             .where("n > 2 and main.n < n")  # of two members, one is the smallest
             .select("bucket", F.col("main.component").alias("main"),
                     F.ceil(F.col("n") / BLOCK_TEXTS).cast("int").alias("blocks"),
                     F.ceil((F.col("n") - F.col("main.n")) / BLOCK_TEXTS).cast("int").alias("asked_blocks")))
    rows = placed.join(sized(saved(mixed, "near-mixed")), "bucket").withColumn("apart", F.expr("component <> main"))
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
    upto = lambda blocks: F.sequence(F.lit(0), F.col(blocks) - 1)
    cell = lambda one, two, asked: F.struct(F.xxhash64("bucket", one, two).alias("cell"), F.lit(asked).alias("asked"))
    held = F.transform(upto("asked_blocks"), lambda k: cell(k, own("blocks"), False))
    asked = F.transform(upto("blocks"), lambda k: cell(own("asked_blocks"), k, True))
    rows = saved(rows.select("id", "component", "apart", F.explode(
        F.when(F.col("apart"), F.concat(held, asked)).otherwise(held)).alias("at"))
        .select("id", "component", "apart", "at.*"), "near-cells")
    tasks = rows.count() // HELD_SIGNATURES + 1

    def compare(group: pa.Table) -> pa.Table:
        pairs = np.array(sorted(_alike_across(group)), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (rows.join(sketches.select("id", "signature"), "id")
            .groupBy(F.pmod("cell", F.lit(tasks))).applyInArrow(compare, "a long, b long"))


def _clusters(sketches: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the sets that share a bucket and look alike."""
    members = sketches.select("id", F.explode("bands").alias("bucket"))
    centres = saved(members.groupBy("bucket").agg(F.min("id").alias("centre"), F.count("*").alias("n"))
                    .where("n > 1"), "near-centres")
    stars = members.join(centres, "bucket").where("id <> centre").select("id", "centre").distinct()
    signatures = sketches.select("id", "signature")
    pairs = (stars.join(signatures, "id").withColumnRenamed("signature", "one")
             .join(signatures.select(F.col("id").alias("centre"), F.col("signature").alias("two")), "centre"))
    near = saved(connected_components(
        pairs.where(_equal_share(F.col("one"), F.col("two")) >= CLUSTER_SHARE)
        .select(F.col("id").alias("a"), F.col("centre").alias("b"))), "near-stars")
    shared = members.join(centres.where("n > 2").select("bucket"), "bucket", "left_semi")
    across = _links_across(sketches, shared, near)
    return connected_components(near.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(across))


def _compare_in_cells(documents: DataFrame, members: DataFrame, text: str, id_column: str, cells: Column,
                      compare: Callable[[pa.Table], pa.Table], kind: str) -> DataFrame:
    """Bring the shingle sets of ``members`` to their ``cells`` and compare each cell in one piece."""
    rows = documents.select(F.col(id_column).alias("text_id"), F.col(text).alias("text")).join(
        sized(members), F.col("text_id") == F.col("id"))
    sets = rows.select(*members.columns, _shingles(F.col("text")).alias("shingles"))
    return (sets.select("*", F.explode(cells).alias("cell")).select(*members.columns, "shingles", "cell.*")
            .groupBy("component", "one", "two").applyInArrow(compare, kind))


def _sets(group: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]


def _linked_in_blocks(documents: DataFrame, clusters: DataFrame, sketches: DataFrame, text: str, id_column: str,
                      percent: int) -> DataFrame:
    """What each set is linked with in its own block of its cluster.

    ``root`` is the smallest set reachable there. A cluster of several blocks has pivots, which
    are in all of them; ``pivot`` is the smallest one reachable.
    """
    weighed = clusters.join(sketches.select(F.col("id").alias("node"), "n_shingles"), "node")
    part = F.pmod(F.xxhash64("node"), F.lit(PIVOTS))
    weights = weighed.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS)).cast("int").alias("blocks"),
        F.array_compact(F.array(*[F.min(F.when(part == k, F.col("node"))) for k in range(PIVOTS)])).alias("pivots"))
    members = saved(clusters.join(weights, "component").select(
        F.col("node").alias("id"), "component", "blocks",
        F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"),
        (F.expr("blocks > 1") & F.array_contains("pivots", F.col("node"))).alias("is_pivot")), "near-members")

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids, is_pivot = group["id"].to_numpy(), group["is_pivot"].to_numpy()
        sets, forest = _sets(group), _Forest(len(ids))
        for i, j in links_within(sets, np.zeros(len(ids)), percent):
            forest.join(i, j)
        roots = [forest.root(i) for i in range(len(ids))]
        pivots = {roots[i]: int(ids[i]) for i in np.flatnonzero(is_pivot)[::-1]}
        return pa.table({"id": ids, "component": group["component"], "blocks": group["blocks"], "block": group["block"],
                         "own": pa.array(group["block"].to_numpy() == group["one"].to_numpy()),
                         "n_shingles": [len(s) for s in sets], "root": ids[roots],
                         "pivot": pa.array([pivots.get(r) for r in roots], pa.int64())})

    cell = lambda block: F.struct(block.alias("one"), F.lit(0).alias("two"))
    cells = F.when(F.col("is_pivot"), F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), cell)).otherwise(
        F.array(cell(F.col("block"))))
    return _compare_in_cells(documents, members, text, id_column, cells, compare,
                             "id long, component long, blocks int, block int, own boolean, n_shingles long, "
                             "root long, pivot long")


def _left_apart(linked: DataFrame) -> DataFrame:
    """The members of the clusters in which some sets aren't linked with the pivot that most are linked with."""
    own = linked.where("own and blocks > 1")
    main = (own.where("pivot is not null").groupBy("component", "pivot").agg(F.count("*").alias("n"))
            .groupBy("component").agg(F.max(F.struct("n", "pivot"))["pivot"].alias("main")))
    rows = own.join(main, "component").groupBy("id", "component", "blocks", "block").agg(
        F.max(F.coalesce(F.expr("pivot <> main"), F.lit(True))).alias("apart"), F.max("n_shingles").alias("n_shingles"))
    asked = rows.where("apart").groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS)).cast("int").alias("asked_blocks"))
    return rows.join(asked, "component").drop("n_shingles")


def _confirmed_links(documents: DataFrame, sketches: DataFrame, text: str, id_column: str,
                     percent: int) -> DataFrame:
    """Links ``a``, ``b`` between sets whose full similarity reaches the threshold.

    They connect all that belongs together. Sets linked with their cluster's main pivot are
    connected already, so only the others are compared with the cluster's other blocks.
    """
    clusters = saved(_clusters(sketches), "near-clusters")
    linked = saved(_linked_in_blocks(documents, clusters, sketches, text, id_column, percent), "near-blocks")
    links = linked.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b"))
    if linked.where("blocks > 1").isEmpty():
        return links
    members = saved(_left_apart(linked), "near-apart")
    if members.isEmpty():
        return links

    def compare(group: pa.Table) -> pa.Table:
        asked, ids = group["asked"].to_numpy(), group["id"].to_numpy()
        found = links_within(_sets(group), asked, percent) if asked.min() != asked.max() else ()
        pairs = np.array(list(found), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    upto = lambda blocks: F.sequence(F.lit(0), F.col(blocks) - 1)
    cell = lambda one, two, asked: F.struct(one.alias("one"), two.alias("two"), F.lit(asked).alias("asked"))
    place = F.pmod(F.xxhash64("id"), F.col("asked_blocks")).cast("int")
    held = F.transform(upto("asked_blocks"), lambda k: cell(k, F.col("block"), 0))
    asked = F.transform(upto("blocks"), lambda k: cell(place, k, 1))
    cells = F.when(F.col("apart"), F.concat(held, asked)).otherwise(held)
    return links.unionByName(_compare_in_cells(documents, members, text, id_column, cells, compare, "a long, b long"))


def near_groups(documents: DataFrame, text: str = "text", id_column: str = "doc_id",
                percent: int = 75) -> DataFrame:
    """Every document's id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets' intersection is at least
    ``percent`` hundredths of their union; ``component_id`` is the smallest id that
    can be reached over links. One document of each component is kept, that with the
    smallest id. A text without words, or null, is linked with nothing, and a row
    without an id has no component; both are kept. Rows that repeat an id come back
    as often as they came. An empty table gives an empty result.
    """
    ship_package(documents.sparkSession)
    sketches = saved(documents.select(F.col(id_column).cast("long").alias("id"),
                                      sketched(F.col(text)).alias("s")).select("id", "s.*"), "near-sketches")
    same = ["n_shingles", "set_hash", "set_hash2"]
    filled = sketches.where("n_shingles > 0 and id is not null")
    classes = saved(filled.groupBy(*same).agg(F.min("id").alias("first_id")), "near-classes")
    single = (filled.join(classes.withColumnRenamed("first_id", "id"), [*same, "id"])
              .dropDuplicates(["id"]))
    single = saved(single.select("id", "n_shingles", "bands", "signature"), "near-sets")
    links = _confirmed_links(documents, single, text, id_column, percent)
    groups = saved(connected_components(links).select(
        F.col("node").alias("first_id"), "component"), "near-groups")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "first_id")).otherwise(F.col("id"))
    return (sketches.select("id", *same).join(classes, same, "left").join(sized(groups), "first_id", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))


def keep_one_of_each(documents: DataFrame, text: str = "text", id_column: str = "doc_id",
                     percent: int = 75) -> DataFrame:
    """The documents without those that are near-duplicates of a kept one, with their own columns."""
    dropped = saved(near_groups(documents, text, id_column, percent).where(~F.col("kept"))
                    .select(id_column).distinct(), "near-dropped")
    return documents.join(sized(dropped), id_column, "left_anti").select(*own_columns(documents))
