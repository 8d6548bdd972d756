"""Hard negatives: for an anchor and one of its best positives, the best rows of other labels
whose score lies in a band below the positive's.

Scores are inner products of whole numbers. A vector is cut into segments, and each segment's
mean and deviation (the length of what is left after taking the mean away) are stored. The
product of two segments is their length times the product of their means, plus or minus at
most the product of their deviations. Summed over segments this bounds a score from both
sides. Pairs that the bounds of long segments can't rule out go on to shorter segments, and
only what is left is scored exactly.

Anchors are taken in blocks of bounded size. A block is sent to all tasks, which hold it
against their rows; each task keeps the best rows per anchor, and Spark merges these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.frames import saved
from panelcast.session import new_workspace, ship_package

#: Numbers of segments of a vector, each a multiple of the one before.
LEVELS = (1, 4, 16)
SEGMENTS = LEVELS[-1]
#: Anchors in one block, about.
BLOCK_ANCHORS = 8_192
#: Largest size of a vector's component, so that scores fit in 64 bits.
LARGEST = 1 << 24
RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
          "negative_score long")
#: Pairs compared at once in a task.
_PAIRS = 1 << 20
#: Part of the pairs from which on all are computed at once rather than one by one.
_MANY = 1 / 16
_ROUNDING = 1e-5


def _segment_summaries(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each of a vector's shortest segments."""
    parts = vectors.reshape(len(vectors), SEGMENTS, -1).astype(np.float64)
    means = parts.mean(axis=2)
    return means, np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))


@dataclass
class Vectors:
    """Some rows: ids, labels, components and the summaries of their segments."""

    ids: np.ndarray
    labels: np.ndarray
    parts: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    @staticmethod
    def of(table: pa.Table) -> Vectors:
        lists = [table.column(c).combine_chunks() for c in ("vector", "means", "deviations")]
        matrices = [c.flatten().to_numpy().reshape(len(c), -1 if len(c) else 0) for c in lists]
        return Vectors(table.column("id").to_numpy(), table.column("label").to_numpy(), *matrices)

    def __getitem__(self, which: slice) -> Vectors:
        return Vectors(*(x[which] for x in vars(self).values()))

    def summaries(self, segments: int) -> tuple[np.ndarray, np.ndarray]:
        """Means, times the root of the segment's length, and deviations of longer segments."""
        length = self.parts.shape[1] // SEGMENTS
        means = self.means.reshape(len(self.ids), segments, -1)
        deviations = self.deviations.reshape(means.shape)
        centre = means.mean(axis=2)
        spread = (deviations ** 2).sum(axis=2) + length * ((means - centre[:, :, None]) ** 2).sum(axis=2)
        return centre * np.sqrt(self.parts.shape[1] // segments), np.sqrt(spread)


def _products(a: np.ndarray, b: np.ndarray, pairs: tuple | None) -> np.ndarray:
    """Inner products of all rows of both, or of the given pairs."""
    return a @ b.T if pairs is None else np.einsum("ij,ij->i", a[pairs[0]], b[pairs[1]])


def pairs_within(rows: Vectors, anchors: Vectors, allowed: np.ndarray, least: np.ndarray,
                 most: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The allowed pairs of row and anchor whose score lies between the anchor's ``least`` and ``most``.

    Returns the rows' and anchors' indexes and the scores.
    """
    pairs, left = None, allowed
    for segments in LEVELS:
        (m1, d1), (m2, d2) = rows.summaries(segments), anchors.summaries(segments)
        middle, spread = _products(m1, m2, pairs), _products(d1, d2, pairs)
        spread += _ROUNDING * (np.abs(middle) + spread) + _ROUNDING
        low, high = (least, most) if pairs is None else (least[pairs[1]], most[pairs[1]])
        possible = (middle + spread >= low) & (middle - spread <= high)
        if pairs is None:
            left = left & possible
            if np.count_nonzero(left) < _MANY * left.size:
                pairs = np.nonzero(left)
        else:
            pairs = pairs[0][possible], pairs[1][possible]
    # Whole numbers up to 2**53 are exact in floating point, where products are much faster.
    largest = max((np.abs(v.parts).max(initial=0) for v in (rows, anchors)))
    kind = np.float64 if int(largest) ** 2 * rows.parts.shape[1] < 2 ** 53 else np.int64
    scores = _products(rows.parts.astype(kind), anchors.parts.astype(kind), pairs)
    if pairs is None:
        pairs = np.nonzero(left & (scores >= least) & (scores <= most))
        return *pairs, scores[pairs].astype(np.int64)
    hit = (scores >= least[pairs[1]]) & (scores <= most[pairs[1]])
    return pairs[0][hit], pairs[1][hit], scores[hit].astype(np.int64)


class Leaders:
    """The ``k`` best rows of each place: higher scores first, then smaller ids."""

    def __init__(self, k: int, least: np.ndarray):
        self.k, self.least = k, least.astype(np.float64)
        self.places, self.scores, self.ids = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def add(self, places: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        if not len(places):
            return
        places, scores, ids = (np.concatenate(x) for x in (
            (self.places, places), (self.scores, scores), (self.ids, ids)))
        order = np.lexsort((ids, -scores, places))
        places, scores, ids = places[order], scores[order], ids[order]
        rank = np.arange(len(places)) - np.searchsorted(places, places)
        self.places, self.scores, self.ids = (x[rank < self.k] for x in (places, scores, ids))
        full = rank == self.k - 1
        self.least[places[full]] = scores[full]


def _best(rows: DataFrame, anchors: Vectors, k: int, same_label: bool, least: np.ndarray,
          most: np.ndarray) -> DataFrame:
    """The ``k`` best rows of each anchor and band, with their rank.

    ``least`` and ``most`` have a row per anchor and a column per band of scores.
    """
    bands = least.shape[1]
    shared = rows.sparkSession.sparkContext.broadcast((anchors, least, most))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, least, most = shared.value
        leaders = Leaders(k, least.ravel())
        step = max(1, _PAIRS // max(1, len(anchors.ids)))
        for batch in batches:
            some = Vectors.of(pa.Table.from_batches([batch]))
            for at in range(0, len(some.ids), step):
                part = some[at:at + step]
                same = part.labels[:, None] == anchors.labels
                allowed = same & (part.ids[:, None] != anchors.ids) if same_label else ~same
                floor = leaders.least.reshape(-1, bands)
                r, a, scores = pairs_within(part, anchors, allowed, floor.min(axis=1), most.max(axis=1))
                for band in range(bands):
                    hit = (scores >= leaders.least[a * bands + band]) & (scores <= most[a, band])
                    leaders.add(a[hit] * bands + band, scores[hit], part.ids[r[hit]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(leaders.places // bands), pa.array(leaders.places % bands), pa.array(leaders.scores),
             pa.array(leaders.ids)], ["anchor", "band", "score", "id"])

    best = Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(run, "anchor long, band long, score long, id long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def summarised(vectors: DataFrame, id_column: str, label: Column, vector: Column, scale: int = 256) -> DataFrame:
    """Save ids, labels and vectors with the summaries of their segments.

    Each component becomes the whole number at or below ``scale`` times its value. Rows with a
    null id, label, vector or component, or with a component that isn't finite or becomes larger
    than ``LARGEST``, take no part. Of rows with one id, the one with the smallest label
    and vector stays. Shorter vectors are filled up with zeros.
    """
    ship_package(vectors.sparkSession)
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > LARGEST / scale))
    rows = (vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"), label.cast("long").alias("label"),
                           vector.cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~odd)
            .withColumn("vector", F.transform("vector", lambda x: F.floor(scale * x).cast("int")))
            .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    longest = vectors.agg(F.max(F.size(vector))).first()[0] or 0
    width = max(1, -(-longest // SEGMENTS)) * SEGMENTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = np.zeros((batch.num_rows, width), dtype=np.int32)
            lists = batch.column("vector")
            sizes = np.diff(lists.offsets.to_numpy())
            parts[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(kind))
                       for x, kind in zip((parts, *_segment_summaries(parts)), (pa.int32(), pa.float64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), *columns],
                                             ["id", "label", "vector", "means", "deviations"])

    return saved(rows.mapInArrow(run, "id long, label long, vector array<int>, means array<double>, "
                                      "deviations array<double>"), "vector-segments")


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
         band: tuple[int, int] = (30, 90), block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """Hard negatives of every anchor and each of its ``positives`` best rows of the same label.

    ``rows`` comes from ``summarised``. A negative has another label and a score of ``band``
    percent of the positive's; the best ``negatives`` of them are returned. Equal scores are
    ordered by id. Positives with a negative score, or without a row in the band, give no rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    target = new_workspace(spark, "hard-negatives")
    anchors = rows.where(is_anchor)
    blocks = -(-anchors.count() // block_anchors)
    spark.createDataFrame([], RESULT).write.parquet(target)
    for block in range(blocks):
        some = Vectors.of(anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow())
        n = len(some.ids)
        if not n:
            continue
        scores, ids = np.full((n, positives), -1, dtype=np.int64), np.zeros((n, positives), dtype=np.int64)
        everything = np.full((n, 1), np.inf)
        # At most ``positives`` rows for each anchor of the block.
        for r in _best(rows, some, positives, True, -everything, everything).collect():
            scores[r.anchor, r["rank"] - 1], ids[r.anchor, r["rank"] - 1] = r.score, r.id
        least = np.where(scores < 0, np.inf, -(-band[0] * scores // 100))
        most = np.where(scores < 0, -np.inf, band[1] * scores // 100)
        found = _best(rows, some, negatives, False, least, most)
        pairs = spark.createDataFrame(pa.table({
            "anchor": np.repeat(np.arange(n), positives), "band": np.tile(np.arange(positives), n),
            "anchor_id": np.repeat(some.ids, positives), "positive_id": ids.ravel(), "positive_score": scores.ravel()}))
        (found.join(F.broadcast(pairs), ["anchor", "band"])
         .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                 "positive_score", F.col("score").alias("negative_score"))
         .write.mode("append").parquet(target))
    return spark.read.parquet(target)
