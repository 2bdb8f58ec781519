"""Expected-result SQL (DuckDB dialect) for jobs that follow customers through time, used to test them."""

from .customers_sql import NTILE_SEGMENT_CASE
from .lines_sql import CLEAN_NTILE_CTE, CLEAN_QUANTILE_CTE

# Clean lines with one spelling per customer number, and each customer's metrics, tiles and segment at every month start.
STATES_CTE = CLEAN_NTILE_CTE + """,
lines AS (
  SELECT CAST(CAST(CAST(trim(customer_id) AS DOUBLE) AS BIGINT) AS VARCHAR) AS customer_id, invoice_no, invoice_ts, line_total FROM clean
),
dates AS (SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2022-01-01', DATE '2024-01-02', INTERVAL 1 MONTH) t(d)),
rfm AS (
  SELECT as_of, customer_id, CAST(as_of - CAST(max(invoice_ts) AS DATE) AS INTEGER) AS recency_days,
         count(DISTINCT invoice_no) AS frequency_orders, CAST(round(sum(line_total), 2) AS DECIMAL(38,2)) AS monetary_value
  FROM lines JOIN dates ON invoice_ts < as_of GROUP BY as_of, customer_id
),
tiles AS (
  SELECT *,
         ntile(5) OVER (PARTITION BY as_of ORDER BY recency_days DESC, customer_id) AS r_score,
         ntile(5) OVER (PARTITION BY as_of ORDER BY frequency_orders, customer_id) AS f_score,
         ntile(5) OVER (PARTITION BY as_of ORDER BY monetary_value, customer_id) AS m_score
  FROM rfm
),
states AS (
  SELECT as_of, customer_id, recency_days, frequency_orders, monetary_value, concat(r_score, f_score, m_score) AS rfm_cell,
""" + NTILE_SEGMENT_CASE + """
  FROM tiles
)"""

MONTHLY_SEGMENT_HISTORY_SQL = "WITH " + STATES_CTE + """,
actions AS (
  SELECT as_of, segment, arg_max(action, (revised_at, revision_id)) AS action,
         arg_max({'team': owner_team}, (revised_at, revision_id)).team AS owner_team
  FROM playbook_revisions JOIN dates ON revised_at < as_of GROUP BY as_of, segment
)
SELECT states.*, action, owner_team FROM states LEFT JOIN actions USING (as_of, segment)"""

SEGMENT_RETENTION_CURVE_SQL = "WITH " + STATES_CTE + """,
waits AS (
  SELECT segment, days, EXISTS (
           SELECT 1 FROM lines WHERE lines.customer_id = states.customer_id AND invoice_ts >= as_of AND invoice_ts < as_of + days) AS back
  FROM states, (VALUES (30), (60), (90)) w(days)
  WHERE as_of + days <= DATE '2024-01-01'
)
SELECT segment, days, count(*) AS customers, count(*) FILTER (back) AS returned,
       CAST((count(*) FILTER (back) * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS return_pct
FROM waits GROUP BY segment, days"""

SEGMENT_OUTCOMES_SQL = "WITH " + STATES_CTE + """,
later AS (
  SELECT customer_id, count(DISTINCT invoice_no) AS orders, sum(line_total) AS spend
  FROM lines WHERE invoice_ts >= DATE '2023-07-01' AND invoice_ts < DATE '2024-01-01' GROUP BY customer_id
)
SELECT segment, count(*) AS customers, sum(monetary_value) AS earlier_revenue, count(orders) AS returning_customers,
       CAST((count(orders) * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS return_rate_pct,
       coalesce(sum(orders), 0) AS later_orders, round(coalesce(sum(spend), 0), 2) AS later_revenue
FROM states LEFT JOIN later USING (customer_id) WHERE as_of = DATE '2023-07-01' GROUP BY segment"""

COHORT_VALUE_REPORT_SQL = "WITH " + CLEAN_QUANTILE_CTE + """,
lines AS (SELECT customer_id, line_total, date_trunc('month', invoice_ts) AS m FROM clean WHERE invoice_ts < DATE '2024-01-01'),
won AS (SELECT customer_id, min(m) AS cohort FROM lines GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS customers FROM won GROUP BY cohort),
grid AS (SELECT cohort, customers, unnest(range(cohort::TIMESTAMP, TIMESTAMP '2024-01-01', INTERVAL 1 MONTH)) AS m FROM sizes),
active AS (SELECT cohort, m, count(DISTINCT customer_id) AS active_customers, sum(line_total) AS spend FROM lines JOIN won USING (customer_id) GROUP BY cohort, m),
sums AS (
  SELECT cohort, m, customers, coalesce(active_customers, 0) AS active_customers, CAST(coalesce(spend, 0) * 10000000 AS HUGEINT) AS units,
         CAST(sum(coalesce(spend, 0)) OVER (PARTITION BY cohort ORDER BY m) * 10000000 AS HUGEINT) AS so_far
  FROM grid LEFT JOIN active USING (cohort, m)
)
SELECT CAST(cohort AS DATE) AS cohort, CAST(datediff('month', cohort, m) AS INTEGER) AS month_number, customers, active_customers,
       CAST(units // 100000 + CASE WHEN units % 100000 > 50000 OR (units % 100000 = 50000 AND (units // 100000) % 2 = 1) THEN 1 ELSE 0 END AS DECIMAL(38,0)) * 0.01 AS revenue,
       CAST(so_far // (customers * 100000) + CASE WHEN so_far % (customers * 100000) * 2 > customers * 100000
            OR (so_far % (customers * 100000) * 2 = customers * 100000 AND (so_far // (customers * 100000)) % 2 = 1) THEN 1 ELSE 0 END AS DECIMAL(38,0)) * 0.01 AS value_per_customer
FROM sums"""
