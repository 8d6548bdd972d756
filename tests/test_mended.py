"""Re-runs of the export ingest, forecasts from tree models, and reports in another time zone."""

import random

from pyspark.sql import functions as F

from panelcast.operators import quality
from panelcast.operators.features import FEATURES, TARGET
from panelcast.operators.histogram_trees import Settings, TreeModel, fit_model, forest, training_table
from panelcast.sources import tables
from tests.conftest import data_dir

HEADER = "order_id,order_date,year,month,category,net_revenue,ticket,margin_pct,quantity"


def test_tree_models_score_rows_without_target(spark):
    r = random.Random(1)
    rows = [(i, *[r.random() for _ in FEATURES]) for i in range(120)]
    df = spark.createDataFrame(rows, "k long, " + ", ".join(f"{f} double" for f in FEATURES))
    train = df.withColumn(TARGET, 100 * F.col(FEATURES[0]))
    for settings in (forest(5, 3), Settings(3, 2)):
        model = TreeModel.read(fit_model(training_table(train, FEATURES, TARGET, ["k"]), settings), FEATURES)
        scores = [x.predicted for x in df.select(model.prediction().alias("predicted")).collect()]
        assert len(scores) == 120 and -10 <= min(scores) < max(scores) <= 110
        share = model.importance(spark).agg(F.sum("importance")).first()[0]
        assert abs(share - 1) < 1e-9


def test_reports_do_not_depend_on_the_time_zone(spark):
    lines = tables.order_lines(spark, data_dir("sf0.001"))
    products = tables.products(spark, data_dir("sf0.001"))
    results = []
    for zone in ("UTC", "America/Sao_Paulo", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        results.append((sorted(map(tuple, quality.late_arrival_profile(lines).collect())),
                        sorted(map(tuple, quality.order_quality_summary(lines, products).collect()))))
    assert results[0] == results[1] == results[2]
