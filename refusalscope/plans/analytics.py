"""Reporting, trend and sequence jobs over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refusalscope.operators import analytics as a
from refusalscope.operators import report as r
from refusalscope.operators import sequences as s
from refusalscope.plans.report import REPORT_ALL_YEARS_SQL, REPORT_ROWS_SQL, all_years_report
from refusalscope.sources.tables import read_order_lines, read_payments

DEFAULT_YEAR = r.DEFAULT_YEAR


def _report(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return r.refused_legitimate_report(read_payments(spark, data_dir), read_order_lines(spark, data_dir), year, sort=False)


def refusal_rate_by_method_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payments, refusals, false declines and refusal rate per method."""
    return a.refusal_rate_by_method_month(read_payments(spark, data_dir))


def false_declines_by_state_method(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Report rows, orders and value of the year's false declines per state and method."""
    return a.false_declines_by_state_method(_report(spark, data_dir, year))


def false_decline_value_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order value lost each month to false declines of orders never approved."""
    return a.false_decline_value_by_month(read_payments(spark, data_dir), read_order_lines(spark, data_dir))


def state_method_pivot(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The year's report rows per state, one column per canonical method plus other."""
    return a.state_method_pivot(_report(spark, data_dir, year))


def false_declines_rollup(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The year's report rows and value per state and method, with subtotals and a total."""
    return a.false_declines_rollup(_report(spark, data_dir, year))


def customer_false_declines(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per customer, the year's falsely declined orders and their value."""
    return a.customer_false_declines(_report(spark, data_dir, year), read_order_lines(spark, data_dir))


def top_customers_by_false_declines(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The ten customers with the most falsely declined orders in the year."""
    return a.top_customers_by_false_declines(customer_false_declines(spark, data_dir, year))


def top_products_by_revenue(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The twenty products with the highest line revenue in the year."""
    return a.top_products_by_revenue(read_order_lines(spark, data_dir), year)


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per number of distinct lines, per year."""
    return a.basket_size_distribution(read_order_lines(spark, data_dir))


def payment_lag_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-to-payment lag per method: count, minimum, maximum, mean, negatives."""
    return a.payment_lag_by_method(read_payments(spark, data_dir), read_order_lines(spark, data_dir))


def late_settlements(spark: SparkSession, data_dir: str, days: int = 5) -> DataFrame:
    """Payments settled more than ``days`` days after their order was created."""
    return a.late_settlements(read_payments(spark, data_dir), read_order_lines(spark, data_dir), days)


def score_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per score tenth, fraud verdict and status."""
    return a.score_band_distribution(read_payments(spark, data_dir))


def score_threshold_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall of the score at thresholds 0.05 to 0.95."""
    return a.score_threshold_confusion(read_payments(spark, data_dir))


def high_score_not_flagged(spark: SparkSession, data_dir: str, cutoff: float = 0.8) -> DataFrame:
    """Refused-but-legitimate payments with a fraud score of at least ``cutoff``."""
    return a.high_score_not_flagged(read_payments(spark, data_dir), cutoff)


def hourly_refusal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refusals and false declines by weekday and hour, Brazilian local time."""
    return a.hourly_refusal_profile(read_payments(spark, data_dir))


def customer_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and year: orders, lines, units, spend and spend per order."""
    return a.customer_order_stats(read_order_lines(spark, data_dir))


def product_revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and revenue per month, state and product."""
    return a.product_revenue_by_state(read_order_lines(spark, data_dir))


def order_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order totals above their state's mean plus three standard deviations."""
    return a.order_value_outliers(read_order_lines(spark, data_dir))


def rolling_7day_false_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily false declines per state with a trailing seven-day total."""
    return s.rolling_7day_false_declines(read_payments(spark, data_dir), read_order_lines(spark, data_dir))


def running_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's cumulative spend after each order, in time order."""
    return s.running_customer_spend(read_order_lines(spark, data_dir))


def month_over_month_false_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly false declines per method with the change from the month before."""
    return s.month_over_month_false_declines(read_payments(spark, data_dir))


def state_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """States ranked each month by the value of their false declines."""
    return s.state_rank_by_month(all_years_report(read_payments(spark, data_dir), read_order_lines(spark, data_dir)))


def top_states_per_method(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """For each method, the three states with the most report rows in the year."""
    return s.top_states_per_method(_report(spark, data_dir, year))


def customer_purchase_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each customer's orders grouped into sessions split by ``gap_minutes`` of inactivity."""
    return s.customer_purchase_sessions(read_order_lines(spark, data_dir), gap_minutes)


def payment_attempt_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's payment attempts numbered in time order, with the gap between them."""
    return s.payment_attempt_sequence(read_payments(spark, data_dir))


def method_switch_after_refusal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retries after a refusal by refused and retry method, with approvals."""
    return s.method_switch_after_refusal(read_payments(spark, data_dir))


def false_decline_recovery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of falsely declined orders later approved, per month and method."""
    return a.false_decline_recovery_rate(read_payments(spark, data_dir))


# --------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect); report-based queries use the 2025 report.

_MONTH = "CAST(date_trunc('month', {c} AT TIME ZONE 'UTC') AS DATE)"
_REFUSED_LEGIT = "status = false AND avaliacao_fraude.fraude = false"
_LINE_AMOUNT = "VALOR_UNITARIO * QUANTIDADE"

REFUSAL_RATE_BY_METHOD_MONTH_SQL = f"""
SELECT {_MONTH.format(c='data_processamento')} AS month, forma_pagamento,
       count(*) AS payments,
       count(*) FILTER (WHERE status = false) AS refused,
       count(*) FILTER (WHERE {_REFUSED_LEGIT}) AS false_declines,
       CASE WHEN count(status) > 0
            THEN CAST(count(*) FILTER (WHERE status = false) AS DOUBLE) / count(status) END AS refusal_rate
FROM payments WHERE data_processamento IS NOT NULL
GROUP BY 1, 2
"""

FALSE_DECLINES_BY_STATE_METHOD_SQL = f"""
SELECT uf, forma_pagamento, count(*) AS report_rows, count(DISTINCT id_pedido) AS orders,
       sum(valor_total_pedido) AS total_value
FROM ({REPORT_ROWS_SQL}) r GROUP BY uf, forma_pagamento
"""

FALSE_DECLINE_VALUE_BY_MONTH_SQL = f"""
WITH declined AS (
  SELECT DISTINCT id_pedido, {_MONTH.format(c='data_processamento')} AS month
  FROM payments
  WHERE id_pedido IS NOT NULL AND {_REFUSED_LEGIT} AND data_processamento IS NOT NULL
    AND id_pedido NOT IN (SELECT id_pedido FROM payments WHERE status = true AND id_pedido IS NOT NULL)),
v AS (SELECT ID_PEDIDO AS oid, sum({_LINE_AMOUNT}) AS total FROM order_lines WHERE ID_PEDIDO IS NOT NULL GROUP BY 1)
SELECT month, count(*) AS orders, sum(total) AS value
FROM declined LEFT JOIN v ON declined.id_pedido = v.oid GROUP BY month
"""

STATE_METHOD_PIVOT_SQL = f"""
SELECT uf,
       count(*) FILTER (WHERE forma_pagamento = 'PIX') AS PIX,
       count(*) FILTER (WHERE forma_pagamento = 'CARTAO_CREDITO') AS CARTAO_CREDITO,
       count(*) FILTER (WHERE forma_pagamento = 'BOLETO') AS BOLETO,
       count(*) FILTER (WHERE forma_pagamento IS NULL
                         OR forma_pagamento NOT IN ('PIX', 'CARTAO_CREDITO', 'BOLETO')) AS other
FROM ({REPORT_ROWS_SQL}) r GROUP BY uf
"""

FALSE_DECLINES_ROLLUP_SQL = f"""
SELECT CAST(CASE grouping(uf, forma_pagamento) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       uf, forma_pagamento, count(*) AS report_rows, sum(valor_total_pedido) AS total_value
FROM ({REPORT_ROWS_SQL}) r GROUP BY ROLLUP (uf, forma_pagamento)
"""

CUSTOMER_FALSE_DECLINES_SQL = f"""
WITH per_order AS (SELECT id_pedido, max(valor_total_pedido) AS v FROM ({REPORT_ROWS_SQL}) r GROUP BY id_pedido),
owners AS (SELECT DISTINCT ID_PEDIDO AS oid, ID_CLIENTE FROM order_lines
           WHERE ID_PEDIDO IS NOT NULL AND ID_CLIENTE IS NOT NULL)
SELECT o.ID_CLIENTE, count(*) AS orders, sum(p.v) AS value
FROM per_order p JOIN owners o ON p.id_pedido = o.oid GROUP BY o.ID_CLIENTE
"""

TOP_CUSTOMERS_BY_FALSE_DECLINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY orders DESC, value DESC NULLS LAST, ID_CLIENTE) AS INTEGER) AS rank,
       ID_CLIENTE, orders, value
FROM ({CUSTOMER_FALSE_DECLINES_SQL}) c
ORDER BY rank LIMIT 10
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, PRODUTO) AS INTEGER) AS rank, PRODUTO, revenue, units
FROM (SELECT PRODUTO, sum({_LINE_AMOUNT}) AS revenue, sum(QUANTIDADE) AS units
      FROM order_lines
      WHERE PRODUTO IS NOT NULL AND DATA_CRIACAO >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
        AND DATA_CRIACAO < TIMESTAMPTZ '2026-01-01 00:00:00+00'
      GROUP BY PRODUTO) p
ORDER BY rank LIMIT 20
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_lines WHERE ID_PEDIDO IS NOT NULL),
o AS (SELECT ID_PEDIDO, min(DATA_CRIACAO) AS first_at, count(*) AS n_lines FROM d GROUP BY ID_PEDIDO)
SELECT CAST(year(first_at AT TIME ZONE 'UTC') AS INTEGER) AS year, n_lines, count(*) AS orders
FROM o WHERE first_at IS NOT NULL GROUP BY 1, 2
"""

_LAGS = """
WITH c AS (SELECT ID_PEDIDO AS oid, min(DATA_CRIACAO) AS created_at FROM order_lines
           WHERE ID_PEDIDO IS NOT NULL AND DATA_CRIACAO IS NOT NULL GROUP BY 1),
l AS (SELECT p.id_pedido, p.forma_pagamento, p.status, c.created_at, p.data_processamento,
             (epoch_us(p.data_processamento) - epoch_us(c.created_at)) / 1e6 AS lag
      FROM payments p JOIN c ON p.id_pedido = c.oid WHERE p.data_processamento IS NOT NULL)
"""

PAYMENT_LAG_BY_METHOD_SQL = _LAGS + """
SELECT forma_pagamento, count(*) AS payments, min(lag) AS min_lag, max(lag) AS max_lag, avg(lag) AS mean_lag,
       count(*) FILTER (WHERE lag < 0) AS negative
FROM l GROUP BY forma_pagamento
"""

LATE_SETTLEMENTS_SQL = _LAGS + """
SELECT id_pedido, forma_pagamento, status, created_at, data_processamento, lag / 86400.0 AS lag_days
FROM l WHERE epoch_us(data_processamento) > epoch_us(created_at) + 5 * 86400000000
"""

SCORE_BAND_DISTRIBUTION_SQL = """
SELECT least(floor(avaliacao_fraude.score * 10), 9) / 10.0 AS band, avaliacao_fraude.fraude AS fraude, status,
       count(*) AS payments
FROM payments WHERE avaliacao_fraude.score >= 0 AND avaliacao_fraude.score <= 1
GROUP BY 1, 2, 3
"""

SCORE_THRESHOLD_CONFUSION_SQL = """
WITH t AS (SELECT CAST(i * 5 AS DOUBLE) / 100 AS threshold FROM range(1, 20) r(i)),
p AS (SELECT avaliacao_fraude.score AS s, avaliacao_fraude.fraude AS f FROM payments
      WHERE avaliacao_fraude.score IS NOT NULL AND avaliacao_fraude.fraude IS NOT NULL),
tot AS (SELECT count(*) FILTER (WHERE f) AS pos, count(*) FILTER (WHERE NOT f) AS neg FROM p),
ge AS (SELECT t.threshold, count(p.s) FILTER (WHERE p.f) AS tp, count(p.s) FILTER (WHERE NOT p.f) AS fp
       FROM t LEFT JOIN p ON p.s >= t.threshold GROUP BY t.threshold)
SELECT threshold, tp, fp, (SELECT pos FROM tot) - tp AS fn, (SELECT neg FROM tot) - fp AS tn,
       CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
       CASE WHEN (SELECT pos FROM tot) > 0 THEN CAST(tp AS DOUBLE) / (SELECT pos FROM tot) END AS recall
FROM ge
"""

HIGH_SCORE_NOT_FLAGGED_SQL = f"""
SELECT id_pedido, forma_pagamento, valor_pagamento, data_processamento, avaliacao_fraude.score AS score
FROM payments WHERE {_REFUSED_LEGIT} AND avaliacao_fraude.score >= 0.8
"""

HOURLY_REFUSAL_PROFILE_SQL = f"""
SELECT CAST(isodow(data_processamento AT TIME ZONE 'America/Sao_Paulo') AS INTEGER) AS weekday,
       CAST(hour(data_processamento AT TIME ZONE 'America/Sao_Paulo') AS INTEGER) AS hour,
       count(*) AS payments, count(*) FILTER (WHERE status = false) AS refused,
       count(*) FILTER (WHERE {_REFUSED_LEGIT}) AS false_declines,
       CAST(count(*) FILTER (WHERE status = false) AS DOUBLE) / count(*) AS refusal_rate
FROM payments WHERE data_processamento IS NOT NULL AND status IS NOT NULL
GROUP BY 1, 2
"""

CUSTOMER_ORDER_STATS_SQL = f"""
SELECT ID_CLIENTE, CAST(year(DATA_CRIACAO AT TIME ZONE 'UTC') AS INTEGER) AS year,
       count(DISTINCT ID_PEDIDO) AS orders, count(*) AS lines, sum(QUANTIDADE) AS units,
       sum({_LINE_AMOUNT}) AS spend,
       CASE WHEN count(DISTINCT ID_PEDIDO) > 0 THEN sum({_LINE_AMOUNT}) / count(DISTINCT ID_PEDIDO) END AS avg_order
FROM order_lines WHERE ID_CLIENTE IS NOT NULL AND DATA_CRIACAO IS NOT NULL
GROUP BY 1, 2
"""

PRODUCT_REVENUE_BY_STATE_SQL = f"""
SELECT {_MONTH.format(c='DATA_CRIACAO')} AS month, UF, PRODUTO, count(*) AS lines, sum(QUANTIDADE) AS units,
       sum({_LINE_AMOUNT}) AS revenue
FROM order_lines WHERE DATA_CRIACAO IS NOT NULL GROUP BY 1, 2, 3
"""

ORDER_VALUE_OUTLIERS_SQL = f"""
WITH t AS (SELECT ID_PEDIDO, UF, DATA_CRIACAO, sum({_LINE_AMOUNT}) AS total FROM order_lines
           GROUP BY ID_PEDIDO, UF, DATA_CRIACAO),
k AS (SELECT * FROM t WHERE UF IS NOT NULL AND total IS NOT NULL),
s AS (SELECT UF, avg(total) AS state_mean, stddev_pop(total) AS state_stddev FROM k GROUP BY UF)
SELECT k.ID_PEDIDO, k.UF, k.DATA_CRIACAO, k.total, s.state_mean, s.state_stddev,
       (k.total - s.state_mean) / s.state_stddev AS z
FROM k JOIN s ON k.UF = s.UF
WHERE s.state_stddev > 0 AND k.total > s.state_mean + 3 * s.state_stddev
"""

ROLLING_7DAY_FALSE_DECLINES_SQL = f"""
WITH fd AS (SELECT id_pedido, CAST(data_processamento AT TIME ZONE 'UTC' AS DATE) AS day FROM payments
            WHERE {_REFUSED_LEGIT} AND data_processamento IS NOT NULL),
st AS (SELECT DISTINCT ID_PEDIDO AS oid, UF FROM order_lines WHERE ID_PEDIDO IS NOT NULL AND UF IS NOT NULL),
daily AS (SELECT st.UF AS uf, fd.day, count(*) AS daily FROM fd LEFT JOIN st ON fd.id_pedido = st.oid GROUP BY 1, 2),
span AS (SELECT uf, min(day) AS lo, max(day) AS hi FROM daily GROUP BY uf),
cal AS (SELECT uf, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
filled AS (SELECT cal.uf, cal.day, coalesce(daily.daily, 0) AS daily
           FROM cal LEFT JOIN daily ON cal.uf IS NOT DISTINCT FROM daily.uf AND cal.day = daily.day)
SELECT uf, day, daily,
       CAST(sum(daily) OVER (PARTITION BY uf ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d
FROM filled
"""

RUNNING_CUSTOMER_SPEND_SQL = f"""
WITH o AS (SELECT ID_CLIENTE, ID_PEDIDO, min(DATA_CRIACAO) AS order_time,
                  coalesce(sum({_LINE_AMOUNT}), 0) AS order_value
           FROM order_lines WHERE ID_CLIENTE IS NOT NULL AND ID_PEDIDO IS NOT NULL
           GROUP BY 1, 2 HAVING min(DATA_CRIACAO) IS NOT NULL)
SELECT ID_CLIENTE, ID_PEDIDO, order_time, order_value,
       row_number() OVER w AS order_seq,
       sum(order_value) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM o WINDOW w AS (PARTITION BY ID_CLIENTE ORDER BY order_time, ID_PEDIDO)
"""

MONTH_OVER_MONTH_FALSE_DECLINES_SQL = f"""
WITH c AS (SELECT forma_pagamento, {_MONTH.format(c='data_processamento')} AS month, count(*) AS n
           FROM payments WHERE {_REFUSED_LEGIT} AND data_processamento IS NOT NULL GROUP BY 1, 2),
span AS (SELECT forma_pagamento, min(month) AS lo, max(month) AS hi FROM c GROUP BY 1),
cal AS (SELECT forma_pagamento, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
f AS (SELECT cal.forma_pagamento, cal.month, coalesce(c.n, 0) AS false_declines
      FROM cal LEFT JOIN c ON cal.forma_pagamento IS NOT DISTINCT FROM c.forma_pagamento AND cal.month = c.month)
SELECT forma_pagamento, month, false_declines,
       lag(false_declines) OVER w AS previous, false_declines - lag(false_declines) OVER w AS change
FROM f WINDOW w AS (PARTITION BY forma_pagamento ORDER BY month)
"""

STATE_RANK_BY_MONTH_SQL = f"""
WITH g AS (SELECT {_MONTH.format(c='data_pedido')} AS month, uf,
                  coalesce(sum(valor_total_pedido), 0) AS value, count(*) AS report_rows
           FROM ({REPORT_ALL_YEARS_SQL}) r GROUP BY 1, 2)
SELECT month, uf, value, report_rows,
       CAST(dense_rank() OVER (PARTITION BY month ORDER BY value DESC) AS INTEGER) AS rank
FROM g
"""

TOP_STATES_PER_METHOD_SQL = f"""
SELECT forma_pagamento, position, uf, report_rows FROM (
  SELECT forma_pagamento, uf, count(*) AS report_rows,
         CAST(row_number() OVER (PARTITION BY forma_pagamento ORDER BY count(*) DESC, uf NULLS LAST) AS INTEGER) AS position
  FROM ({REPORT_ROWS_SQL}) r GROUP BY forma_pagamento, uf) x
WHERE position <= 3
"""

CUSTOMER_PURCHASE_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT ID_CLIENTE, ID_PEDIDO, DATA_CRIACAO AS t FROM order_lines
           WHERE ID_CLIENTE IS NOT NULL AND ID_PEDIDO IS NOT NULL AND DATA_CRIACAO IS NOT NULL),
g AS (SELECT *, lag(t) OVER (PARTITION BY ID_CLIENTE ORDER BY t, ID_PEDIDO) AS prev FROM e),
s AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(t) - epoch_us(prev) > 1800000000 THEN t END AS st FROM g),
s2 AS (SELECT *, max(st) OVER (PARTITION BY ID_CLIENTE ORDER BY t, ID_PEDIDO
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start FROM s)
SELECT ID_CLIENTE, session_start, max(t) AS session_end, count(DISTINCT ID_PEDIDO) AS orders, count(*) AS events
FROM s2 GROUP BY 1, 2
"""

_ATTEMPTS = """
WITH d AS (SELECT DISTINCT * FROM payments WHERE id_pedido IS NOT NULL AND data_processamento IS NOT NULL),
s AS (SELECT id_pedido, data_processamento, forma_pagamento, status,
             row_number() OVER w AS attempt,
             lag(data_processamento) OVER w AS prev_time,
             lag(forma_pagamento) OVER w AS prev_method,
             lag(status) OVER w AS prev_status
      FROM d WINDOW w AS (PARTITION BY id_pedido ORDER BY data_processamento,
                          CASE WHEN status = false THEN 0 WHEN status THEN 1 ELSE 2 END,
                          forma_pagamento NULLS FIRST, valor_pagamento NULLS FIRST))
"""

PAYMENT_ATTEMPT_SEQUENCE_SQL = _ATTEMPTS + """
SELECT id_pedido, CAST(attempt AS INTEGER) AS attempt, data_processamento, forma_pagamento, status,
       (epoch_us(data_processamento) - epoch_us(prev_time)) / 1e6 AS gap_seconds
FROM s
"""

METHOD_SWITCH_AFTER_REFUSAL_SQL = _ATTEMPTS + """
SELECT prev_method AS from_method, forma_pagamento AS to_method, count(*) AS retries,
       count(*) FILTER (WHERE status = true) AS approved
FROM s WHERE attempt > 1 AND prev_status = false
GROUP BY 1, 2
"""

FALSE_DECLINE_RECOVERY_RATE_SQL = f"""
WITH r AS (SELECT id_pedido, forma_pagamento, status, avaliacao_fraude.fraude AS fraude, data_processamento AS t
           FROM payments WHERE id_pedido IS NOT NULL AND data_processamento IS NOT NULL),
f AS (SELECT id_pedido, min(t) AS declined_at FROM r WHERE status = false AND fraude = false GROUP BY id_pedido),
fm AS (SELECT f.id_pedido, f.declined_at, min(r.forma_pagamento) AS forma_pagamento
       FROM f JOIN r ON r.id_pedido = f.id_pedido AND r.t = f.declined_at AND r.status = false AND r.fraude = false
       GROUP BY f.id_pedido, f.declined_at),
rec AS (SELECT fm.id_pedido, fm.declined_at, fm.forma_pagamento, min(r.t) AS recovered_at
        FROM fm LEFT JOIN r ON r.id_pedido = fm.id_pedido AND r.status = true AND r.t > fm.declined_at
        GROUP BY fm.id_pedido, fm.declined_at, fm.forma_pagamento)
SELECT {_MONTH.format(c='declined_at')} AS month, forma_pagamento,
       count(*) AS declined_orders, count(recovered_at) AS recovered_orders,
       CAST(count(recovered_at) AS DOUBLE) / count(*) AS recovery_rate,
       avg((epoch_us(recovered_at) - epoch_us(declined_at)) / 3600000000.0) AS mean_hours_to_recover
FROM rec GROUP BY 1, 2
"""
