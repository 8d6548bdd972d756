"""panelcast: monthly sales forecasting on Spark.

Order lines are rolled up into a panel of monthly series, lag / moving-mean /
calendar features are derived with window functions, ridge regression and
MLlib tree ensembles are fitted and compared on a time-based holdout, and
three-month forecasts plus report tables come back as DataFrames.

Every public function takes and returns Spark DataFrames; nothing is collected
to the driver except small model statistics (p x p matrices, fold bounds).
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
