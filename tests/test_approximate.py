"""Approximate aggregates checked against exact brute-force answers."""

from panelcast.plans import lines
from tests.compare import duck
from tests.conftest import data_dir

KEYED = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM order_lines ORDER BY line_id)
SELECT nullif(lower(regexp_replace(nfc_normalize(category), '^\\s+|\\s+$', '', 'g')), '') AS k, *
FROM l"""


def test_approx_distinct_orders_within_five_percent(spark):
    base = data_dir("sf0.01")
    exact = dict(((r[0], r[1], r[2]), r[3]) for r in duck(base).execute(
        f"WITH x AS ({KEYED}) SELECT k, year, month, count(DISTINCT order_id) FROM x "
        "WHERE k IS NOT NULL GROUP BY ALL").fetchall())
    got = {(r.category, r.year, r.month): r.approx_orders
           for r in lines.approx_distinct_orders(spark, base).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_approx_ticket_quantiles_rank_bounds(spark):
    base = data_dir("sf0.01")
    values = {}
    for k, y, t in duck(base).execute(
            f"WITH x AS ({KEYED}) SELECT k, year, ticket FROM x WHERE k IS NOT NULL "
            "AND ticket IS NOT NULL AND NOT isnan(ticket)").fetchall():
        values.setdefault((k, y), []).append(t)
    got = {(r.category, r.year): r for r in lines.approx_ticket_quantiles(spark, base).collect()}
    assert set(got) == set(values)
    for key, vals in values.items():
        n = len(vals)
        assert got[key].n_values == n
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            assert v in vals
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_heavy_hitters_bounds(spark):
    base = data_dir("sf0.01")
    counts = dict(duck(base).execute(
        "WITH l AS (SELECT DISTINCT ON (line_id) * FROM order_lines ORDER BY line_id) "
        "SELECT product_id, count(*) FROM l WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.product_id: r.approx_lines for r in lines.heavy_hitter_products(spark, base).collect()}
    assert {p for p, c in counts.items() if c >= 0.005 * n} <= set(got)
    assert all(counts[p] >= 0.004 * n for p in got)
    assert all(abs(got[p] - counts[p]) <= 0.001 * n for p in got)
