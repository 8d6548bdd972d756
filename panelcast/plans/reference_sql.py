"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant computes one job's result over the tables registered as views
under their own names (``order_lines``, ``order_changes``, ``products``,
``stores``, ``export_lines``). They are independent restatements used by the
tests to check the Spark jobs; the jobs never run them.
"""

from __future__ import annotations

# One row per line_id, and the normalised category key of each line.
_LINES = """
lines AS (SELECT DISTINCT ON (line_id) * FROM order_lines ORDER BY line_id),
keyed AS (
  SELECT *, nullif(lower(regexp_replace(nfc_normalize(category), '^\\s+|\\s+$', '', 'g')), '')
         AS ckey
  FROM lines)"""

_MEASURES = """
  make_date(year, month, 1) AS period,
  CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(28,2)) AS revenue,
  count(order_id) AS n_orders,
  avg(CASE WHEN NOT isnan(ticket) THEN ticket END) AS avg_ticket,
  avg(CASE WHEN NOT isnan(margin_pct) THEN margin_pct END) AS avg_margin,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_qty"""

_PANEL = f"""{_LINES},
panel AS (
  SELECT ckey AS category, year, month, {_MEASURES}
  FROM keyed WHERE ckey IS NOT NULL GROUP BY ckey, year, month)"""

CATEGORY_MONTH_PANEL_SQL = f"WITH {_PANEL} SELECT * FROM panel"

STORE_MONTH_PANEL_SQL = f"""WITH {_LINES}
SELECT store_id, year, month, {_MEASURES} FROM lines GROUP BY store_id, year, month"""

PRODUCT_MONTH_PANEL_SQL = f"""WITH {_LINES}
SELECT product_id, year, month, {_MEASURES} FROM lines
WHERE product_id IS NOT NULL GROUP BY product_id, year, month"""

BRAND_MONTH_PANEL_SQL = f"""WITH {_LINES}
SELECT p.brand, l.year, l.month, {_MEASURES.replace('year, month', 'l.year, l.month')}
FROM lines l JOIN products p USING (product_id) GROUP BY p.brand, l.year, l.month"""

CHANNEL_MONTH_PANEL_SQL = f"""WITH {_LINES}
SELECT s.channel, s.region, l.year, l.month,
  CAST(coalesce(sum(l.net_revenue), 0) AS DECIMAL(28,2)) AS revenue,
  count(*) AS n_lines, count(DISTINCT l.store_id) AS n_stores,
  CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS total_qty
FROM lines l JOIN stores s USING (store_id) GROUP BY s.channel, s.region, l.year, l.month"""

DEDUPLICATED_LINES_SQL = """
SELECT DISTINCT ON (line_id) *, count(*) OVER (PARTITION BY line_id) AS copies
FROM order_lines ORDER BY line_id"""

CATEGORY_LABELS_SQL = f"""WITH {_LINES},
counts AS (SELECT category AS raw_category, any_value(ckey) AS category_key, count(*) AS n_lines
           FROM keyed GROUP BY category),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category_key
                  ORDER BY n_lines DESC, raw_category COLLATE C ASC) AS rn FROM counts)
SELECT raw_category, category_key, n_lines,
  coalesce(category_key IS NOT NULL
    AND raw_category = regexp_replace(nfc_normalize(raw_category), '^\\s+|\\s+$', '', 'g')
    AND rn = 1, false) AS is_clean
FROM ranked"""

BOOKING_MONTH_MISMATCH_SQL = f"""WITH {_LINES}
SELECT line_id, order_id, order_date, year, month,
  CAST(year * 12 + month - (year(order_date) * 12 + month(order_date)) AS INT) AS months_apart
FROM lines
WHERE order_date IS NOT NULL AND (year(order_date) <> year OR month(order_date) <> month)"""

ORPHAN_PRODUCT_LINES_SQL = f"""WITH {_LINES}
SELECT product_id, count(*) AS n_lines,
  CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(28,2)) AS revenue,
  min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM lines WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM products)
GROUP BY product_id"""

LATE_ARRIVAL_PROFILE_SQL = f"""WITH {_LINES},
d AS (SELECT year, month, net_revenue,
        floor((epoch(loaded_at) - epoch(CAST(order_date AS TIMESTAMP))) / 86400) AS delay
      FROM lines WHERE order_date IS NOT NULL)
SELECT year, month, count(*) AS n_lines, CAST(max(delay) AS INT) AS max_delay_days,
  avg(CASE WHEN delay > 7 THEN 1.0 ELSE 0.0 END)::DOUBLE AS share_over_7,
  avg(CASE WHEN delay > 30 THEN 1.0 ELSE 0.0 END)::DOUBLE AS share_over_30,
  CAST(coalesce(sum(CASE WHEN delay > 30 THEN net_revenue END), 0) AS DECIMAL(28,2))
    AS revenue_over_30
FROM d GROUP BY year, month"""

REFUND_SUMMARY_SQL = f"""WITH {_LINES}
SELECT ckey AS category, year, month,
  count(*) FILTER (WHERE net_revenue < 0) AS refund_lines,
  CAST(sum(net_revenue) FILTER (WHERE net_revenue < 0) AS DECIMAL(28,2)) AS refund_revenue,
  CAST(coalesce(sum(quantity) FILTER (WHERE net_revenue < 0), 0) AS BIGINT) AS refund_qty,
  CASE WHEN coalesce(sum(net_revenue) FILTER (WHERE net_revenue > 0), 0) <> 0
       THEN -CAST(sum(net_revenue) FILTER (WHERE net_revenue < 0) AS DOUBLE)
            / CAST(sum(net_revenue) FILTER (WHERE net_revenue > 0) AS DOUBLE) END
    AS refund_share
FROM keyed WHERE ckey IS NOT NULL GROUP BY ckey, year, month
HAVING count(*) FILTER (WHERE net_revenue < 0) > 0"""

ORDER_QUALITY_SUMMARY_SQL = """
WITH c AS (SELECT
  count(*) AS total_rows,
  count(*) - count(DISTINCT line_id) AS repeated_rows,
  count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
  count(*) FILTER (WHERE order_date IS NULL) AS null_order_date,
  count(*) FILTER (WHERE category IS NULL OR trim(category) = '') AS null_category,
  count(*) FILTER (WHERE net_revenue IS NULL) AS null_net_revenue,
  count(*) FILTER (WHERE net_revenue < 0) AS refund_rows,
  count(*) FILTER (WHERE ticket IS NULL OR isnan(ticket)) AS nan_or_null_ticket,
  count(*) FILTER (WHERE margin_pct IS NULL OR isnan(margin_pct)) AS nan_or_null_margin,
  count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
  count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
  count(*) FILTER (WHERE product_id IS NOT NULL
                   AND product_id NOT IN (SELECT product_id FROM products)) AS unknown_product_id,
  count(*) FILTER (WHERE order_date IS NOT NULL
                   AND (year(order_date) <> year OR month(order_date) <> month)) AS period_mismatch,
  count(*) FILTER (WHERE order_date IS NOT NULL
                   AND epoch(loaded_at) > epoch(CAST(order_date AS TIMESTAMP)) + 20 * 86400)
    AS late_rows,
  count(*) FILTER (WHERE category IS NOT NULL
                   AND category NOT IN (SELECT category FROM products)) AS noncanonical_category
FROM order_lines)
UNPIVOT c ON COLUMNS(*) INTO NAME check_name VALUE n_rows"""

_FEATURES = f"""{_PANEL},
f AS (
  SELECT category, period, year, month, CAST(floor((month - 1) / 3) + 1 AS INT) AS quarter,
    CAST(revenue AS DOUBLE) AS revenue, n_orders, avg_ticket, avg_margin, total_qty,
    lag(CAST(revenue AS DOUBLE), 1) OVER w AS revenue_lag1,
    lag(CAST(revenue AS DOUBLE), 2) OVER w AS revenue_lag2,
    lag(CAST(revenue AS DOUBLE), 3) OVER w AS revenue_lag3,
    lag(CAST(revenue AS DOUBLE), 6) OVER w AS revenue_lag6,
    CASE WHEN count(*) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
      THEN sum(CAST(revenue AS DOUBLE)) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) / 3
      END AS revenue_ma3,
    CASE WHEN count(*) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) = 6
      THEN sum(CAST(revenue AS DOUBLE)) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) / 6
      END AS revenue_ma6,
    CASE WHEN count(*) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) = 12
      THEN sum(CAST(revenue AS DOUBLE)) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) / 12
      END AS revenue_ma12,
    CASE WHEN lag(revenue, 2) OVER w <> 0
      THEN (lag(CAST(revenue AS DOUBLE), 1) OVER w / lag(CAST(revenue AS DOUBLE), 2) OVER w - 1)
           * 100 END AS revenue_growth_pct,
    sin(2 * pi() * month / 12) AS month_sin,
    cos(2 * pi() * month / 12) AS month_cos,
    CASE WHEN month >= 10 THEN 1 ELSE 0 END AS is_q4,
    CASE WHEN month IN (11, 12) THEN 1 ELSE 0 END AS is_nov_dec,
    month AS month_of_year,
    lag(avg_ticket, 1) OVER w AS ticket_lag1,
    lag(avg_margin, 1) OVER w AS margin_lag1,
    lag(n_orders, 1) OVER w AS n_orders_lag1,
    CAST(CAST('0x' || substr(md5(category), 1, 8) AS BIGINT) % 100 AS INT) AS category_code
  FROM panel WINDOW w AS (PARTITION BY category ORDER BY period)),
features AS (SELECT * FROM f WHERE COLUMNS(*) IS NOT NULL)"""

FEATURE_TABLE_SQL = f"WITH {_FEATURES} SELECT * FROM features"

CATEGORY_CODES_SQL = f"""WITH {_PANEL},
k AS (SELECT DISTINCT category,
        CAST(CAST('0x' || substr(md5(category), 1, 8) AS BIGINT) % 100 AS INT) AS category_code
      FROM panel)
SELECT category, category_code,
  CAST(count(*) OVER (PARTITION BY category_code) AS INT) AS n_sharing FROM k"""

SERIES_POSITIONS_SQL = f"""WITH {_PANEL}
SELECT category, period,
  CAST(row_number() OVER (PARTITION BY category ORDER BY period) AS INT) AS series_pos,
  row_number() OVER (ORDER BY category COLLATE C, period) - 1 AS row_pos
FROM panel"""

SERIES_GAP_REPORT_SQL = f"""WITH {_PANEL},
g AS (SELECT category, period,
        date_diff('month', lag(period) OVER (PARTITION BY category ORDER BY period), period) - 1
          AS gap
      FROM panel)
SELECT category, min(period) AS first_period, max(period) AS last_period,
  CAST(count(*) AS INT) AS n_months,
  CAST(date_diff('month', min(period), max(period)) + 1 - count(*) AS INT) AS missing_months,
  CAST(coalesce(max(gap), 0) AS INT) AS longest_gap
FROM g GROUP BY category"""

WARMUP_LOSS_REPORT_SQL = f"""WITH {_FEATURES},
p AS (SELECT category, count(*) AS panel_rows,
        count(*) FILTER (WHERE avg_ticket IS NULL OR avg_margin IS NULL) AS null_cov
      FROM panel GROUP BY category),
q AS (SELECT category, count(*) AS feature_rows FROM features GROUP BY category)
SELECT p.category, CAST(panel_rows AS INT) AS panel_rows,
  CAST(coalesce(feature_rows, 0) AS INT) AS feature_rows,
  CAST(panel_rows - coalesce(feature_rows, 0) AS INT) AS dropped_rows,
  CAST(null_cov AS INT) AS null_covariate_rows,
  coalesce(feature_rows, 0) > 0 AS forecastable
FROM p LEFT JOIN q USING (category)"""

PANEL_PROFILE_SQL = f"""WITH {_FEATURES}
SELECT 'panel' AS "table", count(*) AS n_rows, min(period) AS first_period,
  max(period) AS last_period, count(DISTINCT category) AS n_series FROM panel
UNION ALL
SELECT 'features', count(*), min(period), max(period), count(DISTINCT category) FROM features"""

TEMPORAL_SPLIT_SUMMARY_SQL = f"""WITH {_FEATURES}
SELECT CASE WHEN period < DATE '2024-06-01' THEN 'train' ELSE 'test' END AS split,
  count(*) AS n_rows, count(DISTINCT category) AS n_series,
  min(period) AS first_period, max(period) AS last_period, avg(revenue) AS mean_revenue
FROM features GROUP BY 1"""


def _metrics(y: str, p: str) -> str:
    return f"""
  sqrt(avg(({y} - {p}) * ({y} - {p}))) AS rmse,
  avg(abs({y} - {p})) AS mae,
  CASE WHEN count(*) < 2 THEN NULL
       WHEN var_pop({y}) = 0 THEN CASE WHEN max(abs({y} - {p})) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum(({y} - {p}) * ({y} - {p})) / (var_pop({y}) * count(*)) END AS r2,
  100 * avg(CASE WHEN {y} <> -1 THEN abs(({y} - {p}) / ({y} + 1)) END) AS mape"""


NAIVE_LAG1_METRICS_SQL = f"""WITH {_FEATURES}
SELECT CASE WHEN period < DATE '2024-06-01' THEN 'train' ELSE 'test' END AS split,
  count(*) AS n_rows, {_metrics('revenue', 'revenue_lag1')}
FROM features GROUP BY 1"""

_FEATURE_NAMES = ["revenue_lag1", "revenue_lag2", "revenue_lag3", "revenue_lag6",
                  "revenue_ma3", "revenue_ma6", "revenue_ma12", "revenue_growth_pct",
                  "month_sin", "month_cos", "is_q4", "is_nov_dec", "month_of_year",
                  "ticket_lag1", "margin_lag1", "n_orders_lag1", "category_code"]

FEATURE_STANDARDIZATION_SQL = f"""WITH {_FEATURES},
train AS (SELECT * FROM features WHERE period < DATE '2024-06-01'),
s AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{f}' AS feature, {i + 1} AS position, avg(CAST({f} AS DOUBLE)) AS mean, "
    f"stddev_pop(CAST({f} AS DOUBLE)) AS std_pop FROM train"
    for i, f in enumerate(_FEATURE_NAMES)) + """)
SELECT feature, position, mean, std_pop, CASE WHEN std_pop = 0 THEN 1.0 ELSE std_pop END AS scale
FROM s"""

_LATEST = f"""{_FEATURES},
latest AS (SELECT category, arg_max(features, period) AS o FROM features GROUP BY category)"""

LATEST_OBSERVATION_SQL = f"""WITH {_LATEST}
SELECT category, o.period AS origin_period, o.revenue, o.revenue_lag1, o.revenue_lag2,
  o.revenue_lag3, o.revenue_ma3, o.revenue_ma6, o.revenue_ma12, o.revenue_growth_pct,
  o.ticket_lag1, o.margin_lag1, o.n_orders_lag1, o.category_code
FROM latest"""

_HORIZON = f"""{_LATEST},
steps AS (SELECT category, CAST(h AS INT) AS h, o.period AS origin_period,
            CAST(o.period + to_months(h) AS DATE) AS period, o
          FROM latest, range(1, 4) t(h))"""

HORIZON_PERIODS_SQL = f"""WITH {_HORIZON}
SELECT category, h, origin_period, period, strftime(period, '%Y-%m') AS period_label FROM steps"""

FUTURE_FEATURES_CARRY_SQL = f"""WITH {_HORIZON}
SELECT category, h, strftime(period, '%Y-%m') AS period_label,
  o.revenue AS revenue_lag1, o.revenue_lag1 AS revenue_lag2, o.revenue_lag2 AS revenue_lag3,
  o.revenue_lag3 AS revenue_lag6, o.revenue_ma3, o.revenue_ma6, o.revenue_ma12,
  o.revenue_growth_pct,
  sin(2 * pi() * month(period) / 12) AS month_sin,
  cos(2 * pi() * month(period) / 12) AS month_cos,
  CASE WHEN month(period) // 3 + 1 = 4 THEN 1 ELSE 0 END AS is_q4,
  CASE WHEN month(period) IN (11, 12) THEN 1 ELSE 0 END AS is_nov_dec,
  CAST(month(period) AS INT) AS month_of_year,
  o.ticket_lag1, o.margin_lag1, o.n_orders_lag1, o.category_code
FROM steps"""

FUTURE_FEATURES_ALIGNED_SQL = f"""WITH {_HORIZON},
hist AS (
  SELECT category, period AS origin_period,
    CAST(revenue AS DOUBLE) AS l1,
    lag(CAST(revenue AS DOUBLE), 1) OVER w AS l2,
    lag(CAST(revenue AS DOUBLE), 2) OVER w AS l3,
    lag(CAST(revenue AS DOUBLE), 5) OVER w AS l6,
    CASE WHEN count(*) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
      THEN sum(CAST(revenue AS DOUBLE)) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) / 3
      END AS m3,
    CASE WHEN count(*) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6
      THEN sum(CAST(revenue AS DOUBLE)) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) / 6
      END AS m6,
    CASE WHEN count(*) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12
      THEN sum(CAST(revenue AS DOUBLE)) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) / 12
      END AS m12,
    CASE WHEN lag(revenue, 1) OVER w <> 0
      THEN (CAST(revenue AS DOUBLE) / lag(CAST(revenue AS DOUBLE), 1) OVER w - 1) * 100
      END AS g,
    avg_ticket, avg_margin, n_orders
  FROM panel WINDOW w AS (PARTITION BY category ORDER BY period))
SELECT s.category, s.h, strftime(s.period, '%Y-%m') AS period_label,
  l1 AS revenue_lag1, l2 AS revenue_lag2, l3 AS revenue_lag3, l6 AS revenue_lag6,
  m3 AS revenue_ma3, m6 AS revenue_ma6, m12 AS revenue_ma12, g AS revenue_growth_pct,
  sin(2 * pi() * month(s.period) / 12) AS month_sin,
  cos(2 * pi() * month(s.period) / 12) AS month_cos,
  CASE WHEN month(s.period) >= 10 THEN 1 ELSE 0 END AS is_q4,
  CASE WHEN month(s.period) IN (11, 12) THEN 1 ELSE 0 END AS is_nov_dec,
  CAST(month(s.period) AS INT) AS month_of_year,
  avg_ticket AS ticket_lag1, avg_margin AS margin_lag1, n_orders AS n_orders_lag1,
  s.o.category_code AS category_code
FROM steps s JOIN hist USING (category, origin_period)"""

QUARTERLY_CATEGORY_ROLLUP_SQL = f"""WITH {_PANEL}
SELECT category, year, CAST(floor((month - 1) / 3) + 1 AS INT) AS quarter,
  CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(n_orders) AS BIGINT) AS n_orders,
  CAST(sum(total_qty) AS BIGINT) AS total_qty, CAST(count(*) AS INT) AS n_months
FROM panel GROUP BY 1, 2, 3"""

YOY_CATEGORY_GROWTH_SQL = f"""WITH {_PANEL}
SELECT a.category, a.period, a.revenue, b.revenue AS prior_revenue,
  CASE WHEN b.revenue <> 0 THEN (CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1) * 100
       END AS yoy_pct
FROM panel a LEFT JOIN panel b
  ON a.category = b.category AND b.period = CAST(a.period - INTERVAL 12 MONTH AS DATE)"""

CATEGORY_REVENUE_SHARE_SQL = f"""WITH {_PANEL},
y AS (SELECT category, year, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
      FROM panel GROUP BY 1, 2)
SELECT category, year, revenue,
  CASE WHEN sum(revenue) OVER (PARTITION BY year) <> 0
       THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY year) AS DOUBLE)
       END AS share,
  CAST(rank() OVER (PARTITION BY year ORDER BY revenue DESC) AS INT) AS rank
FROM y"""

TOP_STORES_MONTHLY_SQL = f"""WITH {_LINES},
sp AS (SELECT store_id, year, month, CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(28,2))
         AS revenue FROM lines GROUP BY 1, 2, 3),
r AS (SELECT year, month, store_id, revenue,
        CAST(rank() OVER (PARTITION BY year, month ORDER BY revenue DESC) AS INT) AS rank,
        CASE WHEN sum(revenue) OVER (PARTITION BY year, month) <> 0
             THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY year, month)
                  AS DOUBLE) END AS share
      FROM sp)
SELECT * FROM r WHERE rank <= 10"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {_LINES},
r AS (SELECT ckey AS category, year, product_id,
        CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(28,2)) AS revenue
      FROM keyed WHERE product_id IS NOT NULL AND ckey IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY category, year ORDER BY revenue DESC) AS INT)
        AS rank FROM r)
SELECT k.category, k.year, k.product_id, p.product_name, k.revenue, k.rank
FROM k LEFT JOIN products p USING (product_id) WHERE k.rank <= 5"""

SEASONAL_NAIVE_BACKTEST_SQL = f"""WITH {_PANEL},
t AS (SELECT a.category, CAST(a.revenue AS DOUBLE) AS y, CAST(b.revenue AS DOUBLE) AS p
      FROM panel a JOIN panel b
        ON a.category = b.category AND b.period = CAST(a.period - INTERVAL 12 MONTH AS DATE)
      WHERE a.period >= DATE '2024-06-01')
SELECT category, count(*) AS n_rows,
  sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
  100 * avg(CASE WHEN y <> -1 THEN abs((y - p) / (y + 1)) END) AS mape
FROM t GROUP BY category"""

_UPSERT = """
base AS (SELECT DISTINCT ON (line_id) * FROM order_lines {lines_filter} ORDER BY line_id),
ev AS (SELECT DISTINCT ON (change_id) * FROM order_changes {changes_filter} ORDER BY change_id),
win AS (SELECT DISTINCT ON (line_id) * FROM ev ORDER BY line_id, changed_at DESC, change_id DESC),
state AS (
  SELECT coalesce(w.line_id, b.line_id) AS line_id,
    CASE WHEN w.line_id IS NULL THEN b.order_id ELSE w.order_id END AS order_id,
    CASE WHEN w.line_id IS NULL THEN b.line_no ELSE w.line_no END AS line_no,
    CASE WHEN w.line_id IS NULL THEN b.order_date ELSE w.order_date END AS order_date,
    CASE WHEN w.line_id IS NULL THEN b.year ELSE w.year END AS year,
    CASE WHEN w.line_id IS NULL THEN b.month ELSE w.month END AS month,
    CASE WHEN w.line_id IS NULL THEN b.category ELSE w.category END AS category,
    CASE WHEN w.line_id IS NULL THEN b.store_id ELSE w.store_id END AS store_id,
    CASE WHEN w.line_id IS NULL THEN b.product_id ELSE w.product_id END AS product_id,
    CASE WHEN w.line_id IS NULL THEN b.net_revenue ELSE w.net_revenue END AS net_revenue,
    CASE WHEN w.line_id IS NULL THEN b.ticket ELSE w.ticket END AS ticket,
    CASE WHEN w.line_id IS NULL THEN b.margin_pct ELSE w.margin_pct END AS margin_pct,
    CASE WHEN w.line_id IS NULL THEN b.quantity ELSE w.quantity END AS quantity,
    w.change_id AS last_change_id, w.op
  FROM base b FULL OUTER JOIN win w ON b.line_id = w.line_id),
current_lines AS (SELECT * EXCLUDE (op) FROM state WHERE op IS NULL OR op <> 'D')"""

ORDER_UPSERT_SQL = ("WITH " + _UPSERT.format(lines_filter="", changes_filter="")
                    + " SELECT * FROM current_lines")

PANEL_AS_OF_SQL = ("WITH " + _UPSERT.format(
    lines_filter="WHERE epoch(loaded_at) < epoch(TIMESTAMPTZ '2024-07-01 00:00:00+00')",
    changes_filter="WHERE epoch(changed_at) < epoch(TIMESTAMPTZ '2024-07-01 00:00:00+00')")
    + """,
keyed AS (SELECT *, nullif(lower(regexp_replace(nfc_normalize(category), '^\\s+|\\s+$', '', 'g')),
          '') AS ckey FROM current_lines)
SELECT ckey AS category, year, month, """ + _MEASURES + """
FROM keyed WHERE ckey IS NOT NULL GROUP BY ckey, year, month""")

PANEL_OVER_CURRENT_LINES_SQL = ("WITH " + _UPSERT.format(lines_filter="", changes_filter="")
                                + """,
keyed AS (SELECT *, nullif(lower(regexp_replace(nfc_normalize(category), '^\\s+|\\s+$', '', 'g')),
          '') AS ckey FROM current_lines)
SELECT ckey AS category, year, month, """ + _MEASURES + """
FROM keyed WHERE ckey IS NOT NULL GROUP BY ckey, year, month""")

ON_TIME_REVENUE_SQL = f"""WITH {_LINES},
d AS (SELECT *, epoch(CAST(make_date(year, month, 1) + INTERVAL 1 MONTH AS TIMESTAMP))
              + 30 * 86400 AS deadline
      FROM keyed WHERE ckey IS NOT NULL)
SELECT ckey AS category, year, month,
  CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(28,2)) AS revenue, count(*) AS n_lines
FROM d WHERE epoch(loaded_at) < deadline GROUP BY ckey, year, month"""

CHANGE_FEED_AUDIT_SQL = """
WITH d AS (SELECT change_id, any_value(line_id) AS line_id, any_value(op) AS op,
             any_value(changed_at) AS changed_at, count(*) AS copies
           FROM order_changes GROUP BY change_id),
e AS (SELECT *,
        max(changed_at) OVER (PARTITION BY line_id ORDER BY change_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_max,
        count(*) OVER (PARTITION BY line_id, changed_at) AS ties,
        min(CASE WHEN op = 'I' THEN change_id END) OVER (PARTITION BY line_id) AS first_insert
      FROM d)
SELECT op, sum(copies) AS n_events, sum(copies - 1) AS duplicate_deliveries,
  count(*) FILTER (WHERE earlier_max > changed_at) AS late_arrivals,
  count(*) FILTER (WHERE ties > 1) AS tied_events,
  count(*) FILTER (WHERE op IN ('U', 'D')
                   AND line_id NOT IN (SELECT line_id FROM order_lines)
                   AND (first_insert IS NULL OR first_insert > change_id)) AS unknown_lines
FROM e GROUP BY op"""

CLEAN_ORDER_LINES_SQL = f"""WITH {_LINES}
SELECT line_id, order_id, line_no, order_date, year, month, ckey AS category, store_id,
  product_id, net_revenue, CASE WHEN NOT isnan(ticket) THEN ticket END AS ticket,
  CASE WHEN NOT isnan(margin_pct) THEN margin_pct END AS margin_pct, quantity, loaded_at
FROM keyed WHERE ckey IS NOT NULL AND month BETWEEN 1 AND 12"""

_TRAIN = f"""{_FEATURES},
train AS (SELECT * FROM features WHERE period < DATE '2024-06-01')"""

EXPANDING_FOLDS_BY_ROW_SQL = f"""WITH {_TRAIN},
pos AS (SELECT category, period, row_number() OVER (ORDER BY category COLLATE C, period) - 1 AS p,
          count(*) OVER () AS n FROM train),
b AS (SELECT f AS fold, n - (4 - f) * (n // 5) AS vs, n - (4 - f) * (n // 5) + n // 5 AS ve, p,
        category, period FROM pos, range(0, 4) t(f))
SELECT CAST(fold AS INT) AS fold, category, period,
  CASE WHEN p < vs THEN 'train' ELSE 'validate' END AS role
FROM b WHERE p < ve"""

EXPANDING_FOLDS_BY_PERIOD_SQL = f"""WITH {_TRAIN},
u AS (SELECT period, row_number() OVER (ORDER BY period) - 1 AS u, count(*) OVER () AS n
      FROM (SELECT DISTINCT period FROM train)),
b AS (SELECT f AS fold, n - (4 - f) * (n // 5) AS vs, n - (4 - f) * (n // 5) + n // 5 AS ve,
        u, period FROM u, range(0, 4) t(f))
SELECT CAST(b.fold AS INT) AS fold, t.category, t.period,
  CASE WHEN u < vs THEN 'train' ELSE 'validate' END AS role
FROM b JOIN train t USING (period) WHERE u < ve"""


def reference_queries() -> dict[str, str]:
    """Job name -> reference SQL."""
    return {
        "monthly_panel": CATEGORY_MONTH_PANEL_SQL,
        "store_month_panel": STORE_MONTH_PANEL_SQL,
        "product_month_panel": PRODUCT_MONTH_PANEL_SQL,
        "brand_month_panel": BRAND_MONTH_PANEL_SQL,
        "channel_month_panel": CHANNEL_MONTH_PANEL_SQL,
        "order_dedup": DEDUPLICATED_LINES_SQL,
        "category_labels": CATEGORY_LABELS_SQL,
        "booking_month_mismatch": BOOKING_MONTH_MISMATCH_SQL,
        "orphan_product_lines": ORPHAN_PRODUCT_LINES_SQL,
        "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
        "refund_summary": REFUND_SUMMARY_SQL,
        "order_quality_summary": ORDER_QUALITY_SUMMARY_SQL,
        "feature_table": FEATURE_TABLE_SQL,
        "category_codes": CATEGORY_CODES_SQL,
        "series_positions": SERIES_POSITIONS_SQL,
        "series_gap_report": SERIES_GAP_REPORT_SQL,
        "warmup_loss_report": WARMUP_LOSS_REPORT_SQL,
        "panel_profile": PANEL_PROFILE_SQL,
        "temporal_split_summary": TEMPORAL_SPLIT_SUMMARY_SQL,
        "naive_lag1_metrics": NAIVE_LAG1_METRICS_SQL,
        "feature_standardization": FEATURE_STANDARDIZATION_SQL,
        "latest_observation": LATEST_OBSERVATION_SQL,
        "horizon_periods": HORIZON_PERIODS_SQL,
        "future_features_carry": FUTURE_FEATURES_CARRY_SQL,
        "future_features_aligned": FUTURE_FEATURES_ALIGNED_SQL,
        "quarterly_category_rollup": QUARTERLY_CATEGORY_ROLLUP_SQL,
        "yoy_category_growth": YOY_CATEGORY_GROWTH_SQL,
        "category_revenue_share": CATEGORY_REVENUE_SHARE_SQL,
        "top_stores_monthly": TOP_STORES_MONTHLY_SQL,
        "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
        "seasonal_naive_backtest": SEASONAL_NAIVE_BACKTEST_SQL,
        "order_upsert": ORDER_UPSERT_SQL,
        "panel_as_of": PANEL_AS_OF_SQL,
        "change_feed_audit": CHANGE_FEED_AUDIT_SQL,
        "clean_order_lines": CLEAN_ORDER_LINES_SQL,
        "expanding_folds_by_row": EXPANDING_FOLDS_BY_ROW_SQL,
        "expanding_folds_by_period": EXPANDING_FOLDS_BY_PERIOD_SQL,
    }
