"""Ridge regression on standardised features, fitted from sufficient statistics.

The model minimises ``sum (y - b - w.z)^2 + alpha * |w|^2`` where
``z = (x - mean) / scale`` uses the training mean and population standard
deviation (scale 1 for a constant feature); the intercept is not penalised.

Fitting is two aggregate passes over the training rows, each a partial
aggregate per task plus a tiny final merge:

1. per group: count, mean and population deviation of every feature and the
   target;
2. per group: the centred Gram matrix ``Z'Z`` and ``Z'(y - ybar)``.

Only those p x p statistics reach the driver, where a p x p system is solved.
This is the normal-equations route that scales to any number of rows; many
fits at once (folds, alphas, cutoffs) share the same two passes through a
``group`` column.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.features import FEATURES, TARGET

_NO_GROUP = "__all__"


@dataclass
class RidgeModel:
    """A fitted ridge model on ``features`` (raw-scale coefficients included)."""
    features: list[str]
    alpha: float
    mean: np.ndarray
    scale: np.ndarray
    std_pop: np.ndarray
    std_coef: np.ndarray
    intercept: float          # b, on standardised features (= training mean of y)
    raw_coef: np.ndarray
    raw_intercept: float
    n_rows: int

    def prediction(self) -> Column:
        """The raw-feature prediction as one JVM-side column expression."""
        expr = F.lit(float(self.raw_intercept))
        for name, coef in zip(self.features, self.raw_coef):
            expr = expr + F.lit(float(coef)) * F.col(name).cast("double")
        return expr


def standardization_stats(train: DataFrame, features: list[str] | None = None,
                          target: str = TARGET, group: str | None = None) -> list[dict]:
    """Per group: n, feature means and population deviations, target mean."""
    features = features or FEATURES
    g = F.col(group) if group else F.lit(_NO_GROUP)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(F.col(target).cast("double")).alias("y_mean")]
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    rows = train.groupBy(g.alias("g")).agg(*aggs).collect()
    out = []
    for r in rows:
        mean = np.array([r[f"m{i}"] for i in range(len(features))], dtype=float)
        std = np.array([r[f"s{i}"] for i in range(len(features))], dtype=float)
        out.append({"group": r["g"], "n": r["n"], "y_mean": r["y_mean"],
                    "mean": mean, "std_pop": std,
                    "scale": np.where(std == 0, 1.0, std)})
    return out


def feature_standardization(train: DataFrame, features: list[str] | None = None) -> DataFrame:
    """One row per feature: position, training mean, population deviation, scale."""
    features = features or FEATURES
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m_{f}"), F.stddev_pop(x).alias(f"s_{f}")]
    wide = train.agg(*aggs)
    items = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i + 1).alias("position"),
                               F.col(f"m_{f}").alias("mean"), F.col(f"s_{f}").alias("std_pop"))
                      for i, f in enumerate(features)])
    return (wide.select(F.explode(items).alias("s"))
            .select("s.feature", "s.position", "s.mean", "s.std_pop",
                    F.when(F.col("s.std_pop") == 0, 1.0).otherwise(F.col("s.std_pop"))
                    .alias("scale")))


def _stats_table(spark: SparkSession, stats: list[dict], group_type: T.DataType,
                 p: int) -> DataFrame:
    """The per-group centre/scale table; one row per group, so small by construction."""
    rows = []
    for s in stats:
        const = [bool(v == 0) for v in s["std_pop"]]
        rows.append((s["group"], float(s["y_mean"]),
                     [float(v) for v in s["mean"]], [float(v) for v in s["scale"]], const))
    schema = T.StructType([
        T.StructField("g", group_type), T.StructField("y_mean", T.DoubleType()),
        T.StructField("mean", T.ArrayType(T.DoubleType())),
        T.StructField("scale", T.ArrayType(T.DoubleType())),
        T.StructField("const", T.ArrayType(T.BooleanType())),
    ])
    return spark.createDataFrame(rows, schema)


def _gram(train: DataFrame, stats: list[dict], features: list[str], target: str,
          group: str | None) -> dict:
    """Per group: Z'Z (upper triangle) and Z'(y - ybar) from one aggregate pass."""
    spark = train.sparkSession
    p = len(features)
    gcol = F.col(group) if group else F.lit(_NO_GROUP)
    gtype = train.schema[group].dataType if group else T.StringType()
    table = _stats_table(spark, stats, gtype, p)
    # The stats table has one row per group (folds, cutoffs, alphas): a fixed,
    # small number, so broadcasting it is safe.
    joined = train.withColumn("g", gcol).join(F.broadcast(table), "g")
    z = [F.when(F.col("const")[i], F.lit(0.0))
         .otherwise((F.col(f).cast("double") - F.col("mean")[i]) / F.col("scale")[i])
         for i, f in enumerate(features)]
    yc = F.col(target).cast("double") - F.col("y_mean")
    projected = joined.select("g", *[zi.alias(f"z{i}") for i, zi in enumerate(z)],
                              yc.alias("yc"))
    aggs = []
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(F.col(f"z{i}") * F.col(f"z{j}")).alias(f"g{i}_{j}"))
        aggs.append(F.sum(F.col(f"z{i}") * F.col("yc")).alias(f"c{i}"))
    out = {}
    for r in projected.groupBy("g").agg(*aggs).collect():
        gram = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                gram[i, j] = gram[j, i] = r[f"g{i}_{j}"]
        out[r["g"]] = (gram, np.array([r[f"c{i}"] for i in range(p)]))
    return out


def _solve(stats: dict, gram: np.ndarray, rhs: np.ndarray, alpha: float,
           features: list[str]) -> RidgeModel:
    p = len(features)
    w = np.linalg.solve(gram + alpha * np.eye(p), rhs)
    w = np.where(stats["std_pop"] == 0, 0.0, w)
    b = float(stats["y_mean"])
    raw = w / stats["scale"]
    raw_b = b - float(np.sum(w * stats["mean"] / stats["scale"]))
    return RidgeModel(features=list(features), alpha=float(alpha), mean=stats["mean"],
                      scale=stats["scale"], std_pop=stats["std_pop"], std_coef=w,
                      intercept=b, raw_coef=raw, raw_intercept=raw_b, n_rows=int(stats["n"]))


def fit_ridge_groups(train: DataFrame, alphas: list[float], group: str | None = None,
                     features: list[str] | None = None,
                     target: str = TARGET) -> dict:
    """Fit one model per (group, alpha) in two passes; returns {(group, alpha): model}."""
    features = features or FEATURES
    stats = standardization_stats(train, features, target, group)
    if not stats:
        raise ValueError("no training rows")
    grams = _gram(train, stats, features, target, group)
    models = {}
    for s in stats:
        gram, rhs = grams[s["group"]]
        for a in alphas:
            models[(s["group"], a)] = _solve(s, gram, rhs, a, features)
    return models


def fit_ridge(train: DataFrame, alpha: float = 10.0, features: list[str] | None = None,
              target: str = TARGET) -> RidgeModel:
    """Fit ridge regression with penalty ``alpha`` on standardised features."""
    return fit_ridge_groups(train, [alpha], None, features, target)[(_NO_GROUP, alpha)]


def coefficient_table(spark: SparkSession, model: RidgeModel) -> DataFrame:
    """One row per term: coefficient on standardised and on raw features."""
    rows = [(f, float(w), float(r)) for f, w, r in
            zip(model.features, model.std_coef, model.raw_coef)]
    rows.append(("intercept", float(model.intercept), float(model.raw_intercept)))
    return spark.createDataFrame(rows, "term string, std_coefficient double, raw_coefficient double")


def grouped_coefficients(spark: SparkSession, models: dict, group_name: str,
                         group_type: str) -> DataFrame:
    """Raw coefficients of many models as a small table keyed by group."""
    rows = [(g, float(m.raw_intercept), [float(c) for c in m.raw_coef])
            for (g, _a), m in models.items()]
    return spark.createDataFrame(
        rows, f"{group_name} {group_type}, intercept double, coef array<double>")


def grouped_prediction(features: list[str] | None = None) -> Column:
    """Prediction from joined ``intercept`` and ``coef`` columns."""
    features = features or FEATURES
    expr = F.col("intercept")
    for i, f in enumerate(features):
        expr = expr + F.col("coef")[i] * F.col(f).cast("double")
    return expr
