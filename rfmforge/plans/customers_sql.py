"""Expected-result SQL (DuckDB dialect) for the per-customer jobs, used to test them.

Rounding is written in whole-number arithmetic on exact sums, so the SQL
states the same half-up or half-to-even rule as the Spark jobs without
relying on either engine's floating point.
"""

from .lines_sql import CLEAN_NTILE_CTE, CLEAN_QUANTILE_CTE

# SQL-style metrics per stored customer number (as_of 2024-01-01), half-up cents.
RFM_NTILE_CTE = CLEAN_NTILE_CTE + """,
rfm AS (
  SELECT customer_id,
         CAST(DATE '2024-01-01' - CAST(max(invoice_ts) AS DATE) AS INTEGER) AS recency_days,
         count(DISTINCT invoice_no) AS frequency_orders,
         CAST(round(sum(line_total), 2) AS DECIMAL(38,2)) AS monetary_value,
         min(invoice_ts) AS first_purchase,
         max(invoice_ts) AS last_purchase
  FROM clean GROUP BY customer_id
)"""

# The SQL-style segment rules over the three scores.
NTILE_SEGMENT_CASE = """         CASE
           WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions (Top Tier)'
           WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Loyal Customers'
           WHEN r_score >= 4 AND f_score <= 2 THEN 'Promising / New Customers'
           WHEN r_score <= 2 AND f_score >= 4 AND m_score >= 4 THEN 'At-Risk (High Value Churn)'
           WHEN r_score <= 2 AND f_score <= 2 AND m_score >= 4 THEN 'Cant Lose Them (Big Spenders)'
           WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Hibernating / Churned'
           ELSE 'Need Attention / Moderate'
         END AS segment"""

# Equal-count tiles, cell code, exact half-up average and the SQL segment rules.
SCORED_NTILE_CTE = RFM_NTILE_CTE + """,
tiles AS (
  SELECT *,
         CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS LAST, customer_id) AS INTEGER) AS r_score,
         CAST(ntile(5) OVER (ORDER BY frequency_orders, customer_id) AS INTEGER) AS f_score,
         CAST(ntile(5) OVER (ORDER BY monetary_value, customer_id) AS INTEGER) AS m_score
  FROM rfm
),
scored AS (
  SELECT customer_id, recency_days, frequency_orders, monetary_value, r_score, f_score, m_score,
         concat(r_score, f_score, m_score) AS rfm_cell,
         CAST(((r_score + f_score + m_score) * 200 + 3) // 6 AS DECIMAL(38,0)) * 0.01 AS avg_rfm_score,
""" + NTILE_SEGMENT_CASE + """
  FROM tiles
)"""

CUSTOMER_RFM_NTILE_SQL = "WITH " + RFM_NTILE_CTE + "\nSELECT * FROM rfm"

SCORE_CUSTOMERS_NTILE_SQL = "WITH " + SCORED_NTILE_CTE + "\nSELECT * FROM scored"

# Script-style metrics: whole 24-hour periods to the anchor, half-to-even cents.
RFM_QUANTILE_CTE = CLEAN_QUANTILE_CTE + """,
anchor AS (SELECT max(invoice_ts) + INTERVAL 1 DAY AS anchor_ts FROM clean),
sums AS (
  SELECT customer_id, max(invoice_ts) AS last_purchase, count(DISTINCT invoice_no) AS frequency,
         CAST(sum(line_total) * 10000000 AS HUGEINT) AS units
  FROM clean GROUP BY customer_id
),
rfm AS (
  SELECT customer_id,
         (epoch_us(anchor_ts) - epoch_us(last_purchase)) // 86400000000 AS recency,
         frequency,
         CAST(units // 100000 + CASE WHEN units % 100000 > 50000 OR (units % 100000 = 50000 AND (units // 100000) % 2 = 1)
                                     THEN 1 ELSE 0 END AS DECIMAL(38,0)) * 0.01 AS monetary
  FROM sums CROSS JOIN anchor
)"""

CUSTOMER_RFM_QUANTILE_SQL = "WITH " + RFM_QUANTILE_CTE + "\nSELECT customer_id, recency, frequency, monetary FROM rfm"

# Quantile bins: exact interpolated edges from order statistics, ranks for frequency.
SCORED_QUANTILE_CTE = RFM_QUANTILE_CTE + """,
cand AS (SELECT * FROM rfm WHERE monetary > 0 AND recency IS NOT NULL),
n AS (SELECT count(*) AS n FROM cand),
pos AS (SELECT j, (j * (n - 1)) // 5 AS lo, (j * (n - 1)) % 5 AS rem FROM n, range(6) t(j)),
r_sorted AS (SELECT recency AS v, row_number() OVER (ORDER BY recency) - 1 AS i FROM cand),
m_sorted AS (SELECT monetary AS v, row_number() OVER (ORDER BY monetary) - 1 AS i FROM cand),
r_edges AS (
  SELECT pos.j, CAST(a.v AS DECIMAL(38,4)) + (CAST(coalesce(b.v, a.v) AS DECIMAL(38,4)) - a.v) * pos.rem / 5 AS e
  FROM pos JOIN r_sorted a ON a.i = pos.lo LEFT JOIN r_sorted b ON b.i = pos.lo + 1
),
m_edges AS (
  SELECT pos.j, CAST(a.v AS DECIMAL(38,4)) + (CAST(coalesce(b.v, a.v) AS DECIMAL(38,4)) - a.v) * pos.rem / 5 AS e
  FROM pos JOIN m_sorted a ON a.i = pos.lo LEFT JOIN m_sorted b ON b.i = pos.lo + 1
),
binned AS (
  SELECT c.customer_id, c.recency, c.frequency, c.monetary,
         CAST(5 - (SELECT count(*) FROM r_edges WHERE j BETWEEN 1 AND 4 AND c.recency > e) AS INTEGER) AS r_score,
         CAST(greatest(1, ((row_number() OVER (ORDER BY c.frequency, c.customer_id)) * 5 - 5 + n.n - 2) // (n.n - 1)) AS INTEGER) AS f_score,
         CAST(1 + (SELECT count(*) FROM m_edges WHERE j BETWEEN 1 AND 4 AND c.monetary > e) AS INTEGER) AS m_score
  FROM cand c CROSS JOIN n
),
scored AS (
  SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score,
         concat(r_score, f_score, m_score) AS rfm_score,
         r_score + f_score + m_score AS rfm_sum,
         CASE
           WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions (Top Tier)'
           WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
           WHEN r_score >= 4 AND f_score <= 2 THEN 'New / Promising'
           WHEN r_score <= 2 AND f_score >= 4 THEN 'At Risk (High Frequency)'
           WHEN r_score <= 2 AND f_score <= 2 AND m_score >= 4 THEN 'Cant Lose Them (High Spend)'
           WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Hibernating / Churned'
           ELSE 'Need Attention'
         END AS segment
  FROM binned
)"""

SCORE_CUSTOMERS_QUANTILE_SQL = "WITH " + SCORED_QUANTILE_CTE + "\nSELECT * FROM scored"

# One profile row each: line counts, distinct and scored customers, revenue of the scored.
DATASET_PROFILE_SQL = (
    "SELECT * FROM (WITH " + RFM_QUANTILE_CTE + """
SELECT 'quantile' AS profile,
       (SELECT count(*) FROM invoice_lines) AS raw_rows,
       (SELECT count(*) FROM (DESCRIBE invoice_lines)) AS raw_columns,
       (SELECT count(*) FROM clean) AS clean_rows,
       6 AS clean_columns,
       (SELECT count(DISTINCT customer_id) FROM clean) AS distinct_customers,
       count(*) AS scored_customers,
       CAST(coalesce(sum(monetary), 0) AS DECIMAL(38,2)) AS total_revenue
FROM rfm WHERE monetary > 0 AND recency IS NOT NULL)
UNION ALL
SELECT * FROM (WITH """ + RFM_NTILE_CTE + """
SELECT 'ntile' AS profile,
       (SELECT count(*) FROM invoice_lines) AS raw_rows,
       (SELECT count(*) FROM (DESCRIBE invoice_lines)) AS raw_columns,
       (SELECT count(*) FROM clean) AS clean_rows,
       6 AS clean_columns,
       (SELECT count(DISTINCT customer_id) FROM clean) AS distinct_customers,
       count(*) AS scored_customers,
       CAST(coalesce(sum(monetary_value), 0) AS DECIMAL(38,2)) AS total_revenue
FROM rfm)"""
)
