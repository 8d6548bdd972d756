"""A text quality classifier: a linear model on n-grams scaled by naive Bayes.

The n-grams are single words and pairs of them, with A-Z taken as a-z, and runs of one
to three word shapes: letters, capitals, digits and signs, each run of one kind written
once, and a mark for a word that repeats the one before it. For each n-gram, the log of the ratio of its frequencies in good
and bad texts is counted over all labelled rows. Texts are vectors of these ratios
where the n-gram occurs, and a hinge-loss model is fitted to them by dual
coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import column, saved, sized
from panelcast.llm.text import WHITE_SPACE, Texts, in_pieces, mix
from panelcast.session import ship_package

#: Bits of an n-gram's number; the first bit tells words from shapes.
FEATURE_BITS = 18
LONGEST_SHAPES, LONGEST_WORDS = 3, 2
#: Labelled rows that the hinge-loss model is fitted to; the ratios count all of them.
FITTED_ROWS = 20_000


def _words_and_shapes(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each word and of its shape, and the text that the word is in."""
    starts, ends = texts.runs(WHITE_SPACE)
    words, owner = texts.hashes(starts, ends), texts.text_of(starts)
    kinds = np.arange(256, dtype=np.uint8)
    kinds[ord("a"):ord("z") + 1] = kinds[0x80:] = ord("a")
    kinds[ord("A"):ord("Z") + 1] = ord("A")
    kinds[ord("0"):ord("9") + 1] = ord("0")
    kinds = kinds[texts.data]
    new = np.ones(len(kinds), dtype=bool)
    new[1:] = kinds[1:] != kinds[:-1]
    new[np.isin(kinds, list(WHITE_SPACE))] = True
    before = np.concatenate(([0], np.cumsum(new)))
    short = Texts(pa.array([], pa.string()))
    short.data = kinds[new]
    shapes = short.hashes(before[starts], before[ends])
    again = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1])) + 1
    shapes[again] = 1
    return texts.hashes(starts, ends, fold_case=True), shapes, owner


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text: the texts' indexes, ascending, and the n-grams' numbers."""
    words, shapes, owner = _words_and_shapes(Texts(column))
    keys = []
    for kind, (items, longest) in enumerate(((shapes, LONGEST_SHAPES), (words, LONGEST_WORDS))):
        grams = np.zeros(len(items), dtype=np.uint64)
        for n in range(min(longest, len(items))):
            grams = mix(grams[:len(items) - n] * np.uint64(31) + items[n:] + np.uint64(n))
            whole = owner[n:] == owner[:len(owner) - n]
            number = (grams[whole] >> np.uint64(65 - FEATURE_BITS)).astype(np.int64)
            keys.append((owner[n:][whole] << 1 | kind) << FEATURE_BITS - 1 | number)
    keys = np.unique(np.concatenate(keys)) if keys else np.zeros(0, dtype=np.int64)
    return keys >> FEATURE_BITS, keys & (1 << FEATURE_BITS) - 1


def _feature_lists(text: Column) -> Column:
    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        lists = []
        for p in in_pieces(texts):
            owner, numbers = features(p)
            bounds = np.searchsorted(owner, np.arange(len(p) + 1)).astype(np.int32)
            lists.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(numbers.astype(np.int32))))
        return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))

    return run(text.cast("string"))


def dual_coordinate_descent(rows: list[np.ndarray], scale: np.ndarray, signs: np.ndarray,
                            cost: np.ndarray, rounds: int = 30, tolerance: float = 1e-3) -> np.ndarray:
    """Weights of the hinge-loss model, the last of them the constant.

    Each row lists the features that are set, each worth its entry of ``scale``.
    ``cost`` is the price of an error on each row.
    """
    weights, dual = np.zeros(len(scale) + 1), np.zeros(len(rows))
    length = np.array([scale[r] @ scale[r] + 1 for r in rows])
    order = np.random.default_rng(0)
    for _ in range(rounds):
        largest = 0.0
        for i in order.permutation(len(rows)):
            r, y = rows[i], signs[i]
            slope = y * (weights[r] @ scale[r] + weights[-1]) - 1
            new = min(max(dual[i] - slope / length[i], 0.0), cost[i])
            if step := new - dual[i]:
                weights[r] += step * y * scale[r]
                weights[-1] += step * y
                dual[i] = new
                largest = max(largest, abs(step) * length[i])
        if largest < tolerance:
            break
    return weights


@dataclass
class QualityModel:
    """What each n-gram adds to a text's margin, and the constant."""

    weights: np.ndarray
    constant: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Score of each text between 0 and 1."""
        owner, numbers = features(column)
        margin = np.bincount(owner, self.weights[numbers], minlength=len(column)) + self.constant
        return 1 / (1 + np.exp(-np.clip(2 * margin, -500, 500)))

    def score(self, text: Column) -> Column:
        """Score column of a text column; null counts as empty."""
        @F.arrow_udf("double")
        def run(texts: pa.Array) -> pa.Array:
            return pa.array(np.concatenate([np.zeros(0), *map(self.scores, in_pieces(texts))]))

        return run(text.cast("string"))


def fit(labelled: DataFrame, text: str = "text", label: str = "label", smoothing: float = 1.0,
        cost: float = 1.0, fitted_rows: int = FITTED_ROWS) -> QualityModel:
    """Learn from texts with labels 0 and 1; rows with another or no label are left out.

    The ratios are counted over all rows. The linear model is fitted to about
    ``fitted_rows`` of them, chosen by a hash of the whole row; both classes weigh the same.
    With labels of one class only, or none, every text scores the same.
    """
    ship_package(labelled.sparkSession)
    rows = saved(labelled.where(F.col(label).isin(0, 1)).select(
        F.col(label).cast("int").alias("label"), F.xxhash64(*[column(c) for c in labelled.columns if c != label]).alias("order"),
        _feature_lists(F.col(text)).alias("features")), "quality-features")
    sizes = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    good, bad = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    if len(sizes) < 2:
        return QualityModel(good, 1.0 if sizes.get(1) else -1.0 if sizes else 0.0)
    # One row per feature at most, of which there are 2**18.
    counts = (rows.select("label", F.explode("features").alias("feature")).groupBy("feature")
              .agg(F.sum("label").alias("good"), F.count("*").alias("n")).toArrow())
    number, good_rows, all_rows = (counts[c].to_numpy() for c in ("feature", "good", "n"))
    good[number], bad[number] = good_rows, all_rows - good_rows
    seen = good + bad > 0
    ratio = np.log((good + smoothing) / (sizes[1] + 2 * smoothing)) - np.log(
        (bad + smoothing) / (sizes[0] + 2 * smoothing))
    ratio[~seen] = 0
    share = fitted_rows / sum(sizes.values())
    sample = (rows.where(F.pmod("order", F.lit(1_000_000)) < share * 1_000_000)
              .toArrow().sort_by([("order", "ascending"), ("label", "ascending")]).combine_chunks())
    labels = sample["label"].to_numpy()
    sizes_of = pc.list_value_length(sample["features"]).to_numpy()
    lists = np.split(pc.list_flatten(sample["features"]).to_numpy(), np.cumsum(sizes_of)[:-1])
    share = np.where(labels == 1, (labels == 1).mean(), (labels == 0).mean())
    weights = dual_coordinate_descent(lists, ratio, np.where(labels == 1, 1.0, -1.0), cost * 0.5 / share)
    return QualityModel(weights[:-1] * ratio, float(weights[-1]))


def labelled_rows(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                  text: str = "text", label: str = "quality") -> DataFrame:
    """The texts of the labelled documents, as ``id``, ``text`` and ``label``."""
    chosen = saved(labels.select(F.col(id_column).alias("labelled_id"), F.col(label).alias("label")), "quality-labels")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    return texts.join(sized(chosen), F.col("id") == F.col("labelled_id")).select("id", "text", "label")
