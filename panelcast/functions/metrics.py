"""Forecast error metrics as aggregate expressions.

* ``rmse``: square root of the mean squared error;
* ``mae``: mean absolute error;
* ``r2``: 1 - SSE / SST around the evaluated rows' own mean; when SST is 0
  it is 1 for a perfect fit and 0 otherwise; NULL for fewer than two rows;
* ``mape``: 100 * mean |(y - p) / (y + 1)|. The +1 keeps zero-revenue months
  finite; rows with y = -1 are left out.

All four are plain aggregates, so they work per split, per model, per series
or per horizon with one ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def metric_columns(actual: str = "actual", predicted: str = "predicted",
                   with_r2: bool = True) -> list[Column]:
    y = F.col(actual).cast("double")
    p = F.col(predicted).cast("double")
    err = y - p
    n = F.count(F.lit(1))
    sse = F.sum(err * err)
    sst = F.var_pop(y) * n
    cols = [
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    ]
    if with_r2:
        r2 = (F.when(n < 2, F.lit(None).cast("double"))
              .when(sst == 0, F.when(F.max(F.abs(err)) == 0, 1.0).otherwise(0.0))
              .otherwise(1 - sse / sst))
        cols.append(r2.alias("r2"))
    ape = F.when(y != -1, F.abs(err / (y + 1)))
    cols.append((F.avg(ape) * 100).alias("mape"))
    return cols


def error_metrics(df: DataFrame, by: list[str], actual: str = "actual",
                  predicted: str = "predicted", with_r2: bool = True) -> DataFrame:
    """``n_rows``, rmse, mae, (r2,) mape per group of ``by``."""
    return (df.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 *metric_columns(actual, predicted, with_r2)))
