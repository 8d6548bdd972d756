"""Regression trees grown from histograms: gradient boosting and random forests.

Every feature is cut into at most ``MAX_BINS`` ranges. A tree grows level by level: for each
node, feature and range the residuals and row weights are summed, and the split with the
largest gain is taken from these sums. The same steps run in two ways:

* a training table of up to ``TASK_ROWS`` rows is grown whole inside tasks, one per model, so
  that many models (candidates, folds, trees of a forest) are fitted side by side;
* a larger one stays where it is. One Spark aggregate per tree level sums the histograms of
  all models at once, and only the chosen splits come to the driver.

Residuals are rounded to multiples of a power of two, so that their sums are exact in any
order, and rows are sampled by a hash of their key. So both ways, and any partitioning, give
the same trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import new_workspace, ship_package, write_table

#: Ranges of values per feature.
MAX_BINS = 64
#: Largest training table that a single task takes; beyond it, Spark aggregates the histograms.
TASK_ROWS = 200_000
#: Rounds after which a large table's predictions so far are saved.
SAVE_EVERY = 20

NODES = ("fit int, tree int, node int, feature int, threshold double, gain double, weight double, value double")


@dataclass(frozen=True)
class Settings:
    """Parameters of one model. ``boosted`` trees fit what the earlier ones left; others fit the target."""

    n_trees: int = 400
    max_depth: int = 4
    learning_rate: float = 0.05
    row_sample: float = 0.8
    feature_sample: float = 0.8
    features_per_split: int | None = None
    min_leaf: int = 1
    leaf_penalty: float = 1.0
    boosted: bool = True
    seed: int = 42


def forest(n_trees: int = 300, max_depth: int = 8, min_leaf: int = 2, features_per_split: int = 4,
           seed: int = 42) -> Settings:
    """A random forest: bootstrapped trees whose predictions are averaged."""
    return Settings(n_trees, max_depth, 1 / n_trees, 0, 1.0, features_per_split, min_leaf, 0.0, False, seed)


def _uniform(*numbers) -> np.ndarray:
    """A number from 0 to 1 drawn by hashing some whole numbers."""
    x = np.uint64(0)
    with np.errstate(over="ignore"):
        for n in numbers:
            x = (x ^ np.asarray(n).astype(np.uint64)) + np.uint64(0x9E3779B97F4A7C15)
            x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            x = x ^ (x >> np.uint64(31))
    return (x >> np.uint64(11)) / float(1 << 53)


#: Chances that a bootstrap sample has a row at most 0, 1, 2 ... times (a Poisson distribution of mean 1).
_TIMES = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


def row_weights(settings: Settings, tree: int, keys: np.ndarray) -> np.ndarray:
    """How often each row counts for a tree."""
    drawn = _uniform(settings.seed, tree, keys)
    return (drawn < settings.row_sample).astype(float) if settings.boosted else np.searchsorted(_TIMES, drawn).astype(float)


def tree_features(settings: Settings, tree: int, n: int) -> np.ndarray:
    """The features that a tree may use, in ascending order."""
    order = np.argsort(_uniform(settings.seed, tree, np.arange(n), 1), kind="stable")
    return np.sort(order[:max(1, int(settings.feature_sample * n))])


class Tree:
    """A binary tree in which node i has the children 2i + 1 and 2i + 2; a leaf's feature is -1."""

    def __init__(self, depth: int):
        size = 2 ** (depth + 1) - 1
        self.feature, self.cut = np.full(size, -1), np.zeros(size, dtype=np.int64)
        self.gain, self.total, self.weight = np.zeros(size), np.zeros(size), np.zeros(size)

    def step(self, bins: np.ndarray, node: np.ndarray) -> np.ndarray:
        """The nodes below, for rows whose node is split."""
        feature = self.feature[node]
        right = bins[np.arange(len(node)), feature] > self.cut[node]
        return np.where(feature >= 0, 2 * node + 1 + right, node)

    def leaves(self, bins: np.ndarray, levels: int | None = None) -> np.ndarray:
        node = np.zeros(len(bins), dtype=np.int64)
        for _ in range(int(math.log2(len(self.feature) + 1)) - 1 if levels is None else levels):
            node = self.step(bins, node)
        return node

    def values(self, settings: Settings, unit: float) -> np.ndarray:
        """What each node adds to a prediction."""
        return settings.learning_rate * unit * self.total / np.maximum(self.weight + settings.leaf_penalty, 1e-300)


def histograms(bins: np.ndarray, at: np.ndarray, residual: np.ndarray, weight: np.ndarray,
               nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of residuals and weights by node, feature and range; rows with ``at`` below 0 don't count."""
    used = (at >= 0) & (weight > 0)
    bins, at, n = bins[used], at[used], bins.shape[1]
    cells = ((at[:, None] * n + np.arange(n)) * MAX_BINS + bins).ravel()
    size = nodes * n * MAX_BINS
    return tuple(np.bincount(cells, np.repeat(x[used], n), size).reshape(nodes, n, MAX_BINS) for x in (residual, weight))


def best_splits(sums: np.ndarray, weights: np.ndarray, settings: Settings, allowed: np.ndarray) -> np.ndarray:
    """Per node: feature, last range on the left, gain, and the sums and weights of both sides.

    Without a split that gains something, the feature is -1. Equal gains go to the first feature and range.
    """
    left, left_weight = np.cumsum(sums, axis=2)[:, :, :-1], np.cumsum(weights, axis=2)[:, :, :-1]
    total, total_weight = sums[:, :1].sum(axis=2, keepdims=True), weights[:, :1].sum(axis=2, keepdims=True)
    right, right_weight = total - left, total_weight - left_weight
    fits = (left_weight >= settings.min_leaf) & (right_weight >= settings.min_leaf) & allowed[:, :, None]
    penalty = settings.leaf_penalty + 1e-300
    gain = left ** 2 / (left_weight + penalty) + right ** 2 / (right_weight + penalty) - total ** 2 / (total_weight + penalty)
    gain = np.where(fits, gain, -1.0).reshape(len(sums), -1)
    best = gain.argmax(axis=1)
    node = np.arange(len(sums))
    feature, cut = np.divmod(best, MAX_BINS - 1)
    most = gain[node, best]
    return np.column_stack([np.where(most > 0, feature, -1), cut, most, left[node, feature, cut], left_weight[node, feature, cut],
                            total[:, 0, 0], total_weight[:, 0, 0]])


def allowed_features(settings: Settings, tree: int, nodes: np.ndarray, n: int) -> np.ndarray:
    """Whether each node may be split by each of ``n`` features."""
    if settings.features_per_split is None:
        return np.ones((len(nodes), n), dtype=bool)
    drawn = _uniform(settings.seed, tree, nodes[:, None], np.arange(n), 2)
    return drawn.argsort(axis=1).argsort(axis=1) < settings.features_per_split


def apply_splits(tree: Tree, nodes: np.ndarray, splits: np.ndarray, features: np.ndarray) -> None:
    """Enter the chosen splits of some nodes in the tree."""
    feature, cut, gain, left, left_weight, total, weight = splits.T
    tree.total[nodes], tree.weight[nodes] = total, weight
    split = feature >= 0
    nodes, index = nodes[split], feature[split].astype(np.int64)
    tree.feature[nodes], tree.cut[nodes], tree.gain[nodes] = features[index], cut[split], gain[split]
    tree.total[2 * nodes + 1], tree.weight[2 * nodes + 1] = left[split], left_weight[split]
    tree.total[2 * nodes + 2] = total[split] - left[split]
    tree.weight[2 * nodes + 2] = weight[split] - left_weight[split]


def grow(settings: Settings, bins: np.ndarray, keys: np.ndarray, target: np.ndarray, unit: float,
         trees: range | None = None) -> Iterator[Tree]:
    """Grow the trees of one model on rows that are all at hand."""
    left_over = target.copy()
    for number in trees or range(settings.n_trees):
        tree, weight = Tree(settings.max_depth), row_weights(settings, number, keys)
        features = tree_features(settings, number, bins.shape[1])
        chosen, residual = bins[:, features], np.rint(left_over / unit) * weight
        node = np.zeros(len(bins), dtype=np.int64)
        for level in range(settings.max_depth):
            nodes = np.arange(2 ** level - 1, 2 ** (level + 1) - 1)
            sums = histograms(chosen, node - nodes[0], residual, weight, len(nodes))
            occupied = sums[1][:, 0].sum(axis=1) > 0
            if not occupied.any():
                break
            some = nodes[occupied]
            splits = best_splits(*(s[occupied] for s in sums), settings,
                                 allowed_features(settings, number, some, len(features)))
            apply_splits(tree, some, splits, features)
            node = tree.step(bins, node)
        if settings.boosted:
            left_over -= tree.values(settings, unit)[node]
        yield tree


@dataclass(frozen=True)
class Fit:
    """One model, or some trees of a forest, to be fitted on the training rows of one fold."""

    settings: Settings
    fold: int = 0
    first_tree: int = 0
    last_tree: int | None = None

    @property
    def trees(self) -> range:
        return range(self.first_tree, self.settings.n_trees if self.last_tree is None else self.last_tree)


@dataclass
class TrainingTable:
    """Rows with binned features, and what is known of them.

    ``rows`` has a ``key``, the features' ``bins`` as bytes, the ``target``, and bit masks of the
    folds in which the row is trained on (``train``) and validated on (``validate``).
    """

    rows: DataFrame
    features: list[str]
    cuts: list[np.ndarray]
    bases: list[float]
    unit: float
    n_rows: int


def _coarse(x: Column) -> Column:
    """A value rounded to four significant digits, so that distinct values stay few on large tables."""
    size = F.pow(F.lit(10.0), F.floor(F.log10(F.abs(x))) - 3)
    return F.when(x == 0, 0.0).otherwise(F.rint(x / size) * size)


def training_table(rows: DataFrame, features: list[str], target: str, keys: list[str], n_folds: int = 1,
                   train: Column | None = None, validate: Column | None = None) -> TrainingTable:
    """Cut the features into ranges with about equally many rows each and save the binned rows.

    ``train`` and ``validate`` are bit masks of folds; by default there is one fold that trains
    on every row. Rows need a target and all features. ``keys`` identify a row.
    """
    ship_package(rows.sparkSession)
    rows = rows.select(F.xxhash64(*keys).alias("key"), F.array(*[F.col(c).cast("double") for c in features]).alias("x"),
                       F.col(target).cast("double").alias("target"), (F.lit(1) if train is None else train).alias("train"),
                       (F.lit(0) if validate is None else validate).alias("validate"))
    steps = F.array(*[F.lit(k / MAX_BINS) for k in range(1, MAX_BINS)])
    found = rows.agg(
        F.count("*").alias("n"), F.max(F.abs("target")).alias("largest"),
        F.array(*[F.avg(F.when(F.col("train").bitwiseAND(1 << f) != 0, F.col("target"))) for f in range(n_folds)]).alias("means"),
        F.array(*[F.percentile(_coarse(F.col("x")[i]), steps) for i in range(len(features))]).alias("cuts")).first()
    cuts = [np.unique(np.array(c or [], dtype=float)) for c in found["cuts"]]
    # Sums of up to n rounded residuals stay below 2**52, where whole numbers are exact.
    bits = 48 - math.ceil(math.log2(found["n"] + 2))
    unit = 2.0 ** (math.frexp(found["largest"] or 1.0)[1] - bits)
    bases = [float(np.float32(m or 0.0)) for m in found["means"]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(cuts))
            bins = np.column_stack([np.searchsorted(c, x[:, i]) for i, c in enumerate(cuts)]).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([b.tobytes() for b in bins], pa.binary()), *(batch.column(i) for i in (2, 3, 4))],
                ["key", "bins", "target", "train", "validate"])

    binned = write_table(rows.mapInArrow(run, "key long, bins binary, target double, train int, validate int"),
                         new_workspace(rows.sparkSession, "binned-rows"))
    return TrainingTable(binned, features, cuts, bases, unit, found["n"])


def _matrix(column: pa.Array | pa.ChunkedArray, n: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, n)


def _side_by_side(table: TrainingTable, fits: list[Fit], run, schema: str) -> DataFrame:
    """Hand each fit its fold's rows in a task of its own: ``run(fit's number, rows)``."""
    folds = F.array(*[F.lit(1 << f.fold) for f in fits])
    numbered = table.rows.select("*", F.posexplode(folds).alias("fit", "bit")).where(
        F.col("train").bitwiseOR(F.col("validate")).bitwiseAND(F.col("bit")) != 0)

    def task(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return run(key[0].as_py(), rows)

    return numbered.repartition(len(fits), "fit").groupBy("fit").applyInArrow(task, schema)


def _node_rows(number: int, tree_number: int, tree: Tree, fit: Fit, table_cuts: list[np.ndarray], unit: float) -> list[tuple]:
    values = tree.values(fit.settings, unit)
    rows = []
    for i in np.flatnonzero(tree.weight > 0).tolist():
        feature = int(tree.feature[i])
        threshold = None if feature < 0 else float(table_cuts[feature][tree.cut[i]])
        rows.append((number, tree_number, i, feature, threshold, float(tree.gain[i]) * unit ** 2, float(tree.weight[i]), float(values[i])))
    return rows


def _as_table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(fields)
    return pa.table([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def fitted_nodes(table: TrainingTable, fits: list[Fit]) -> DataFrame:
    """The nodes of all trees of some models, with the constant of each model as its tree -1."""
    spark, cuts, unit, bases = table.rows.sparkSession, table.cuts, table.unit, table.bases
    constants = spark.createDataFrame(_as_table(
        [(i, -1, 0, -1, None, 0.0, 0.0, bases[f.fold]) for i, f in enumerate(fits) if f.first_tree == 0], NODES), NODES)
    if table.n_rows > TASK_ROWS:
        grown = grow_on_cluster(table, fits)
        rows = [r for i, (f, trees) in enumerate(zip(fits, grown)) for t, tree in zip(f.trees, trees)
                for r in _node_rows(i, t, tree, f, cuts, unit)]
        return constants.union(spark.createDataFrame(_as_table(rows, NODES), NODES))

    def run(number: int, rows: pa.Table) -> pa.Table:
        fit = fits[number]
        rows = rows.filter(pa.array(rows["train"].to_numpy() >> fit.fold & 1 == 1))
        trees = grow(fit.settings, _matrix(rows["bins"], len(cuts)), rows["key"].to_numpy(), rows["target"].to_numpy() - bases[fit.fold],
                     unit, fit.trees)
        return _as_table([r for t, tree in zip(fit.trees, trees) for r in _node_rows(number, t, tree, fit, cuts, unit)], NODES)

    return constants.union(_side_by_side(table, fits, run, NODES))


ERRORS = "fit int, n_trees int, squares double, n long"


def validation_errors(table: TrainingTable, fits: list[Fit], counts: list[int]) -> DataFrame:
    """Sum of squared errors on each fit's validation rows after each number of trees in ``counts``."""
    cuts, unit, bases = table.cuts, table.unit, table.bases
    grown = grow_on_cluster(table, fits) if table.n_rows > TASK_ROWS else None

    def errors(number: int, bins: np.ndarray, target: np.ndarray, trees: Iterator[Tree]) -> list[tuple]:
        fit, found = fits[number], []
        left_over = target - bases[fit.fold]
        for done, tree in enumerate(trees, start=1):
            left_over = left_over - tree.values(fit.settings, unit)[tree.leaves(bins)]
            if done in counts:
                found.append((number, done, float(left_over @ left_over), len(target)))
        return found

    def run(number: int, rows: pa.Table) -> pa.Table:
        fit = fits[number]
        train, validate = (rows.filter(pa.array(rows[c].to_numpy() >> fit.fold & 1 == 1)) for c in ("train", "validate"))
        trees = grow(fit.settings, _matrix(train["bins"], len(cuts)), train["key"].to_numpy(),
                     train["target"].to_numpy() - bases[fit.fold], unit, fit.trees)
        return _as_table(errors(number, _matrix(validate["bins"], len(cuts)), validate["target"].to_numpy(), trees), ERRORS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins, target, validate = _matrix(batch.column("bins"), len(cuts)), batch.column("target").to_numpy(), batch.column("validate").to_numpy()
            for number, fit in enumerate(fits):
                used = validate >> fit.fold & 1 == 1
                yield from _as_table(errors(number, bins[used], target[used], iter(grown[number])), ERRORS).to_batches()

    if grown is None:
        return _side_by_side(table, fits, run, ERRORS)
    return table.rows.mapInArrow(measure, ERRORS).groupBy("fit", "n_trees").agg(
        F.sum("squares").alias("squares"), F.sum("n").alias("n"))


def grow_on_cluster(table: TrainingTable, fits: list[Fit]) -> list[list[Tree]]:
    """Grow the trees of all fits together, with one Spark aggregate per tree level."""
    spark, n, unit = table.rows.sparkSession, len(table.features), table.unit
    rows = table.rows.select("*", F.array(*[F.col("target") - table.bases[f.fold] for f in fits]).alias("left_over"))
    grown, recent = [[] for _ in fits], []

    def left_overs(batch: pa.RecordBatch, bins: np.ndarray, recent: list[dict[int, Tree]]) -> np.ndarray:
        """What the finished trees leave of each row's target, for each fit."""
        left = batch.column("left_over").flatten().to_numpy().reshape(-1, len(fits)).copy()
        for trees in recent:
            for i, tree in trees.items():
                if fits[i].settings.boosted:
                    left[:, i] -= tree.values(fits[i].settings, unit)[tree.leaves(bins)]
        return left

    def level_sums(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            recent, growing, turn, level = shared.value
            first, size, totals = 2 ** level - 1, 2 ** level, {}
            for batch in batches:
                bins, keys, train = _matrix(batch.column("bins"), n), batch.column("key").to_numpy(), batch.column("train").to_numpy()
                left = left_overs(batch, bins, recent)
                for i, tree in growing.items():
                    fit = fits[i]
                    number = fit.trees[turn]
                    weight = row_weights(fit.settings, number, keys) * (train >> fit.fold & 1)
                    sums = histograms(bins[:, tree_features(fit.settings, number, n)], tree.leaves(bins, level) - first,
                                      np.rint(left[:, i] / unit) * weight, weight, size)
                    totals[i] = np.array(sums) + totals.get(i, 0)
            for i, both in totals.items():
                used = np.flatnonzero(both[1][:, 0].sum(axis=1) > 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(used), i, dtype=np.int32)), pa.array((used + first).astype(np.int32)),
                     pa.array([both[:, u].tobytes() for u in used], pa.binary())], ["fit", "node", "sums"])
        return run

    def choose(turn: int):
        def run(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
            i, node = key[0].as_py(), key[1].as_py()
            fit, sums = fits[i], sum(np.frombuffer(s) for s in parts["sums"].to_pylist())
            sums = sums.reshape(2, 1, -1, MAX_BINS)
            best = best_splits(sums[0], sums[1], fit.settings,
                               allowed_features(fit.settings, fit.trees[turn], np.array([node]), sums.shape[2]))
            return pa.table({"fit": [i], "node": [node], "split": [best[0].tolist()]},
                            pa.schema([("fit", pa.int32()), ("node", pa.int32()), ("split", pa.list_(pa.float64()))]))
        return run

    def settle(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                left = left_overs(batch, _matrix(batch.column("bins"), n), shared.value)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(left) + 1, dtype=np.int32) * len(fits)), pa.array(left.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], batch.schema.names)
        return run

    for turn in range(max(len(f.trees) for f in fits)):
        growing = {i: Tree(f.settings.max_depth) for i, f in enumerate(fits) if turn < len(f.trees)}
        open_trees = growing
        for level in range(max(fits[i].settings.max_depth for i in growing)):
            open_trees = {i: t for i, t in open_trees.items() if level < fits[i].settings.max_depth}
            shared = spark.sparkContext.broadcast((recent, open_trees, turn, level))
            splits = (rows.mapInArrow(level_sums(shared), "fit int, node int, sums binary").groupBy("fit", "node")
                      .applyInArrow(choose(turn), "fit int, node int, split array<double>").collect())
            for i, tree in open_trees.items():
                own = [s for s in splits if s.fit == i]
                if own:
                    apply_splits(tree, np.array([s.node for s in own]), np.array([s.split for s in own]),
                                 tree_features(fits[i].settings, fits[i].trees[turn], n))
            if not splits:
                break
        for i, tree in growing.items():
            grown[i].append(tree)
        recent.append(growing)
        if len(recent) == SAVE_EVERY:
            rows = write_table(rows.mapInArrow(settle(spark.sparkContext.broadcast(recent)), rows.schema),
                               new_workspace(spark, "boosting-rounds"))
            recent = []
    return grown


@dataclass
class TreeModel:
    """Trees read back from a table of nodes."""

    features: list[str]
    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    gains: np.ndarray

    @staticmethod
    def read(nodes: DataFrame, features: list[str]) -> TreeModel:
        """``nodes`` holds one model; its size is set by the numbers of trees and levels."""
        t = nodes.toPandas()
        base, t = float(t.value[t.tree < 0].sum()), t[t.tree >= 0]
        shape = (int(t.tree.max()) + 1 if len(t) else 0, 2 ** math.ceil(math.log2(t.node.max() + 2)) - 1 if len(t) else 1)
        feature, threshold, value = np.full(shape, -1), np.zeros(shape), np.zeros(shape)
        feature[t.tree, t.node], threshold[t.tree, t.node], value[t.tree, t.node] = t.feature, t.threshold.fillna(0), t.value
        split = t[t.feature >= 0]
        return TreeModel(features, base, feature, threshold, value,
                         np.bincount(split.feature.astype(int), split.gain, len(features)))

    def predict(self, x: np.ndarray) -> np.ndarray:
        result, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            while (split := feature[node] >= 0).any():
                node = np.where(split, 2 * node + 1 + (x[rows, feature[node]] > threshold[node]), node)
            result += value[node]
        return result

    def prediction(self) -> Column:
        """The model's prediction for a row that has all features."""
        model = self

        @F.arrow_udf("double")
        def run(x: pa.Array) -> pa.Array:
            return pa.array(model.predict(x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), len(model.features))))

        return run(F.array(*[F.col(c).cast("double") for c in self.features]))

    def importance(self, spark: SparkSession) -> DataFrame:
        """Each feature's share of the total gain of all splits; equal shares if there is no split."""
        total = self.gains.sum()
        shares = self.gains / total if total > 0 else np.full(len(self.features), 1 / len(self.features))
        return spark.createDataFrame(list(zip(self.features, shares.tolist())), "feature string, importance double")


def fit_model(table: TrainingTable, settings: Settings) -> DataFrame:
    """The nodes of one model on the first fold's training rows.

    The trees of a forest don't depend on each other and are grown in several tasks.
    """
    step = settings.n_trees if settings.boosted else 20
    fits = [Fit(settings, 0, t, min(t + step, settings.n_trees)) for t in range(0, settings.n_trees, step)]
    return fitted_nodes(table, fits).withColumn("fit", F.lit(0))
