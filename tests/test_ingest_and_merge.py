"""CSV export parsing and change-feed merging on small hand-built inputs."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from panelcast.operators import merge, state_table
from panelcast.sources.tables import ORDER_CHANGE_SCHEMA

HEADER = "order_id,order_date,year,month,category,net_revenue,ticket,margin_pct,quantity"


def export_lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def _line(line_id, revenue, category="Pet Shop"):
    return (line_id, f"PD-{line_id}", 1, dt.date(2024, 1, 5), 2024, 1, category, 5001, 7,
            Decimal(revenue), 1.0, 1.0, 1, dt.datetime(2024, 1, 6))


LINE_SCHEMA = ("line_id long, order_id string, line_no int, order_date date, year int, "
               "month int, category string, store_id long, product_id long, "
               "net_revenue decimal(18,2), ticket double, margin_pct double, quantity long, "
               "loaded_at timestamp")


def _event(change_id, line_id, op, day, revenue=None):
    image = (None,) * 12 if op == "D" else (
        f"PD-{line_id}", 1, dt.date(2024, 1, 5), 2024, 1, "Pet Shop", 5001, 7,
        Decimal(revenue), 1.0, 1.0, 1)
    return (change_id, line_id, op, dt.datetime(2024, 2, day)) + image


def test_upsert_latest_event_wins(spark):
    lines = spark.createDataFrame([_line(1, "10"), _line(1, "10"), _line(2, "20"),
                                   _line(3, "30")], LINE_SCHEMA)
    events = [
        _event(1, 1, "U", 5, "11"), _event(2, 1, "U", 3, "99"),   # arrives late, loses
        _event(3, 2, "D", 4), _event(3, 2, "D", 4),               # delivered twice
        _event(4, 9, "I", 4, "90"),                               # new line
        _event(5, 3, "U", 6, "31"), _event(6, 3, "U", 6, "32"),   # tie: greater id wins
    ]
    changes = spark.createDataFrame(events, ORDER_CHANGE_SCHEMA)
    got = {r.line_id: r for r in merge.upsert(lines, changes).collect()}
    assert sorted(got) == [1, 3, 9]
    assert got[1].net_revenue == Decimal("11.00") and got[1].last_change_id == 1
    assert got[3].net_revenue == Decimal("32.00") and got[3].last_change_id == 6
    assert got[9].net_revenue == Decimal("90.00")


def test_state_table_merge_is_order_free_and_idempotent(spark):
    lines = spark.createDataFrame([_line(i, str(i)) for i in range(1, 6)], LINE_SCHEMA)
    events = [_event(1, 1, "U", 9, "100"), _event(2, 1, "U", 2, "5"), _event(3, 2, "D", 3),
              _event(4, 2, "U", 1, "7"), _event(5, 8, "I", 4, "80")]
    root = tempfile.mkdtemp(prefix="state-")
    one, split = os.path.join(root, "one"), os.path.join(root, "split")
    for path in (one, split):
        state_table.create(lines, path)
    all_events = spark.createDataFrame(events, ORDER_CHANGE_SCHEMA)
    state_table.merge(spark, one, all_events)
    state_table.merge(spark, one, all_events)
    for part in (events[2:], events[:2], events[1:3]):
        state_table.merge(spark, split, spark.createDataFrame(part, ORDER_CHANGE_SCHEMA))
    a = sorted(map(tuple, state_table.current(spark, one).collect()))
    b = sorted(map(tuple, state_table.current(spark, split).collect()))
    assert a == b
    assert [r[0] for r in a] == [1, 3, 4, 5, 8]
