"""Change feeds and revenue streams that are stopped midway and repeated."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panelcast.operators import rollup, state_table
from panelcast.sources.tables import ORDER_CHANGE_SCHEMA
from panelcast.streaming import panel_refresh, revenue_stream
from tests.test_ingest_and_merge import LINE_SCHEMA, _event, _line


def _moved(change_id, line_id, day, category):
    row = list(_event(change_id, line_id, "U", day, "10"))
    row[ORDER_CHANGE_SCHEMA.fieldNames().index("category")] = category
    return tuple(row)


@pytest.mark.parametrize("stop", ["after the merge", "while the panel is written"])
def test_repeated_refresh_moves_a_line_once(spark, tmp_path, stop):
    state, panel, progress = (str(tmp_path / x) for x in ("state", "panel", "progress"))
    lines = spark.createDataFrame([_line(1, "10", "a"), _line(2, "10", "a"), _line(3, "5", "c")], LINE_SCHEMA)
    panel_refresh.build(spark, lines, state, panel)
    events = spark.createDataFrame([_moved(1, 1, 3, "B "), _event(2, 3, "D", 4)], ORDER_CHANGE_SCHEMA)
    state_table.merge(spark, state, events)
    if stop == "while the panel is written":  # only one of the touched months got there
        half = spark.read.parquet(f"{panel}/sums").where("category = 'a'").withColumn("category", F.lit("B "))
        half.withColumn("run", F.lit("000000001-lost")).write.mode("append").parquet(f"{panel}/sums")
    panel_refresh.refresh(spark, events, state, panel, progress)
    got = {r.category: r.revenue for r in panel_refresh.panel(spark, panel).collect()}
    assert got == {"a": Decimal("10.00"), "b": Decimal("10.00")}
    assert panel_refresh.last_applied(spark, progress) == 2


def test_refreshes_in_any_grouping_equal_the_panel_of_the_current_lines(spark, tmp_path):
    """Invented lines far apart, changed, moved, deleted and brought back by events out of order."""
    r = random.Random(5)
    lines = spark.createDataFrame([_line(i * 700_000, str(i), r.choice("ab")) for i in range(30)], LINE_SCHEMA)
    events = [(_event(n, r.randrange(34) * 700_000, "D", r.randint(1, 20)) if n % 4 == 0 else
               _moved(n, r.randrange(34) * 700_000, r.randint(1, 20), r.choice([" A", "b", "c", None]))) for n in range(1, 120)]
    for k, groups in enumerate(([events], [events[60:], events[:70], events[30:50]])):
        state, panel, progress = (str(tmp_path / f"{x}{k}") for x in ("state", "panel", "progress"))
        panel_refresh.build(spark, lines, state, panel)
        for some in groups:
            panel_refresh.refresh(spark, spark.createDataFrame(some, ORDER_CHANGE_SCHEMA), state, panel, progress)
        want = rollup.monthly_panel(state_table.current(spark, state), unique=True)
        assert panel_refresh.panel(spark, panel).dtypes == want.dtypes
        assert sorted(panel_refresh.panel(spark, panel).collect()) == sorted(want.collect())


def test_compacted_table_still_ignores_older_events(spark, tmp_path):
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    state_table.create(spark.createDataFrame([_line(1, "1"), _line(2, "2")], LINE_SCHEMA), one)
    state_table.merge(spark, one, spark.createDataFrame([_event(5, 1, "D", 9)], ORDER_CHANGE_SCHEMA))
    state_table.compact(spark, one, two)
    state_table.merge(spark, two, spark.createDataFrame([_event(4, 1, "U", 8, "7")], ORDER_CHANGE_SCHEMA))
    assert [r.line_id for r in state_table.current(spark, two).collect()] == [2]


def test_repeated_batch_of_revenue_counts_once(spark, tmp_path):
    sums, late = str(tmp_path / "sums"), str(tmp_path / "late")

    def batch(*rows):
        return spark.createDataFrame(
            [(i, c, 2024, m, None if v is None else Decimal(v), dt.datetime(2024, *day)) for i, c, m, v, day in rows],
            "line_id long, category string, year int, month int, net_revenue decimal(18,2), loaded_at timestamp")

    first = batch((1, "Pet", 1, "5", (1, 9)), (2, " pet", 1, None, (2, 9)), (3, "x", 2, "1", (2, 10)))
    for _ in range(2):
        revenue_stream.add_batch(first, 0, sums, late)
    assert revenue_stream.totals(spark, sums).count() == 0
    revenue_stream.add_batch(batch((4, "PET", 1, "7", (3, 2)), (5, None, 1, "7", (3, 2))), 1, sums, late)
    assert [tuple(r) for r in revenue_stream.totals(spark, sums).collect()] == [("pet", 2024, 1, Decimal("5.00"), 2)]
    assert revenue_stream.totals(spark, sums, ended=True).count() == 2
    assert [r.line_id for r in spark.read.parquet(late).collect()] == [4]
    # Copies of counted lines, and a line that lands in order of neither batch.
    stragglers = batch((1, "Pet", 1, "5", (1, 9)), (6, "pet", 1, "2", (1, 3)), (6, "pet", 1, "2", (1, 3)), (4, "PET", 1, "7", (3, 2)))
    for _ in range(2):
        revenue_stream.add_batch(stragglers, 2, sums, late)
    assert [tuple(r) for r in revenue_stream.totals(spark, sums).collect()] == [("pet", 2024, 1, Decimal("7.00"), 3)]
    assert [r.line_id for r in spark.read.parquet(late).collect()] == [4]


def test_refresh_looks_up_old_images_once(spark, tmp_path, monkeypatch):
    state, panel, progress = (str(tmp_path / x) for x in ("state", "panel", "progress"))
    panel_refresh.build(spark, spark.createDataFrame([_line(i, "10", "a") for i in range(5)], LINE_SCHEMA), state, panel)
    found, look_up = spark.sparkContext.accumulator(0), panel_refresh._counted

    @F.udf("long")
    def seen(line_id):
        found.add(1)
        return line_id

    monkeypatch.setattr(panel_refresh, "_counted", lambda *args: look_up(*args).withColumn(
        "line_id", seen.asNondeterministic()("line_id")))
    events = spark.createDataFrame([_moved(i + 1, i, 3, "b") for i in range(3)], ORDER_CHANGE_SCHEMA)
    panel_refresh.refresh(spark, events, state, panel, progress)
    assert found.value == 3
    assert [(r.category, r.n_orders) for r in panel_refresh.panel(spark, panel).orderBy("category").collect()] == [("a", 2), ("b", 3)]
