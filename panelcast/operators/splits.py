"""Time-based train/test split and expanding-window validation folds.

Folds are produced with ``explode`` over the fold numbers a row takes part
in, so no join with a fold table and no global window over the data is
needed; only two scalars (row or unit count) are computed up front.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.features import series_positions


def split_label(cutoff: dt.date | str):
    """``train`` before the cutoff month, ``test`` from it."""
    return F.when(F.col("period") < F.lit(cutoff).cast("date"), "train").otherwise("test")


def temporal_split(features: DataFrame, cutoff: dt.date | str) -> DataFrame:
    return features.withColumn("split", split_label(cutoff))


def split_summary(features: DataFrame, cutoff: dt.date | str,
                  keys: list[str] | None = None) -> DataFrame:
    """Rows, series, span and mean revenue of each side of the split."""
    keys = keys or ["category"]
    return (temporal_split(features, cutoff).groupBy("split")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct(*keys).alias("n_series"),
                 F.min("period").alias("first_period"),
                 F.max("period").alias("last_period"),
                 F.avg("revenue").alias("mean_revenue")))


def fold_bounds(n: int, n_splits: int = 4) -> list[tuple[int, int, int]]:
    """(fold, validate_start, validate_end) for ``n`` ordered units."""
    if n < n_splits + 1:
        raise ValueError(f"need at least {n_splits + 1} units for {n_splits} folds, got {n}")
    s = n // (n_splits + 1)
    return [(i, n - (n_splits - i) * s, n - (n_splits - i) * s + s) for i in range(n_splits)]


def _assign(df: DataFrame, pos: str, n: int, n_splits: int) -> DataFrame:
    bounds = fold_bounds(n, n_splits)
    p = F.col(pos)
    folds = F.array(*[
        F.when(p < end, F.struct(F.lit(i).alias("fold"),
                                 F.when(p < start, "train").otherwise("validate").alias("role")))
        for i, start, end in bounds])
    return (df.withColumn("_f", F.explode(F.filter(folds, lambda x: x.isNotNull())))
            .select("*", "_f.fold", "_f.role").drop("_f"))


def expanding_folds_by_row(train: DataFrame, n_splits: int = 4,
                           keys: list[str] | None = None) -> DataFrame:
    """Folds over the stacked row order (series after series), the legacy tuning
    layout. Such folds may train on late months of one series and validate
    on early months of another."""
    keys = keys or ["category"]
    pos = series_positions(train, keys)
    n = pos.count()
    return (_assign(pos, "row_pos", n, n_splits)
            .join(train, keys + ["period"])
            .select("fold", *keys, "period", "role", *[c for c in train.columns
                                                          if c not in keys + ["period"]]))


def expanding_folds_by_period(train: DataFrame, n_splits: int = 4,
                              keys: list[str] | None = None) -> DataFrame:
    """Folds over distinct months: every train month precedes every validate month.

    The distinct months form a small table bounded by the calendar span, so
    numbering them with one ordered window is cheap.
    """
    keys = keys or ["category"]
    months = train.select("period").distinct()
    units = months.select("period", (F.row_number().over(Window.orderBy("period")) - 1)
                          .alias("unit"))
    n = units.count()
    assigned = _assign(units, "unit", n, n_splits)
    return (train.join(F.broadcast(assigned), "period")
            .select("fold", *keys, "period", "role",
                    *[c for c in train.columns if c not in keys + ["period"]]))
