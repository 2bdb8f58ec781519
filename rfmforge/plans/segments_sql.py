"""Expected-result SQL (DuckDB dialect) for the segment reports, used to test them.

Means and shares are rounded from exact whole-number sums: ``half_up`` as
(2N + D) div 2D, half to even by comparing the remainder with half the
divisor.
"""

from .customers_sql import NTILE_SEGMENT_CASE, SCORED_NTILE_CTE, SCORED_QUANTILE_CTE
from .lines_sql import CLEAN_NTILE_CTE

NTILE_SEGMENT_REPORT_SQL = "WITH " + SCORED_NTILE_CTE + """,
seg_sums AS (
  SELECT segment, count(*) AS total_customers, CAST(sum(monetary_value) AS DECIMAL(38,2)) AS total_revenue,
         CAST(sum(monetary_value) * 100 AS HUGEINT) AS cents,
         CAST(sum(recency_days) AS HUGEINT) AS rsum, count(recency_days) AS rn,
         CAST(sum(frequency_orders) AS HUGEINT) AS fsum
  FROM scored GROUP BY segment
),
tot AS (SELECT sum(total_customers) AS all_customers, sum(cents) AS all_cents FROM seg_sums)
SELECT segment, total_customers,
       CAST((total_customers * 20000 + all_customers) // (2 * all_customers) AS DECIMAL(38,0)) * 0.01 AS customer_pct,
       total_revenue,
       CAST((cents * 20000 + all_cents) // (2 * all_cents) AS DECIMAL(38,0)) * 0.01 AS revenue_pct,
       CASE WHEN rn = 0 THEN NULL ELSE
         CAST(sign(rsum) * ((abs(rsum) * 20 + rn) // (2 * rn)) AS DECIMAL(38,0)) * 0.1 END AS avg_recency_days,
       CAST((fsum * 20 + total_customers) // (2 * total_customers) AS DECIMAL(38,0)) * 0.1 AS avg_frequency_orders,
       CAST((cents * 2 + total_customers) // (2 * total_customers) AS DECIMAL(38,0)) * 0.01 AS avg_customer_value
FROM seg_sums CROSS JOIN tot
ORDER BY total_revenue DESC, segment"""

# Each rounded figure: quotient and remainder of whole numbers, then half to even.
QUANTILE_SEGMENT_REPORT_SQL = "WITH " + SCORED_QUANTILE_CTE + """,
seg_sums AS (
  SELECT segment, count(*) AS total_customers, CAST(sum(monetary) AS DECIMAL(38,2)) AS total_revenue,
         CAST(sum(monetary) * 100 AS HUGEINT) AS cents,
         CAST(sum(recency) AS HUGEINT) AS rsum, CAST(sum(frequency) AS HUGEINT) AS fsum
  FROM scored GROUP BY segment
),
tot AS (SELECT sum(total_customers) AS all_customers, sum(cents) AS all_cents FROM seg_sums),
parts AS (
  SELECT segment, total_customers, total_revenue,
         rsum * 10 AS a_n, total_customers AS a_d,
         fsum * 10 AS b_n, total_customers AS b_d,
         cents, total_customers * 100 AS c_d,
         total_customers * 10000 AS d_n, all_customers AS d_d,
         cents * 10000 AS e_n, all_cents AS e_d
  FROM seg_sums CROSS JOIN tot
),
q AS (
  SELECT *,
         a_n // a_d AS aq, a_n % a_d AS ar,
         b_n // b_d AS bq, b_n % b_d AS br,
         (cents * 100) // c_d AS cq, (cents * 100) % c_d AS cr,
         d_n // d_d AS dq, d_n % d_d AS dr,
         e_n // e_d AS eq, e_n % e_d AS er
  FROM parts
)
SELECT segment, total_customers, total_revenue,
       CAST(aq + CASE WHEN 2 * ar > a_d OR (2 * ar = a_d AND aq % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 10 AS avg_recency_days,
       CAST(bq + CASE WHEN 2 * br > b_d OR (2 * br = b_d AND bq % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 10 AS avg_order_frequency,
       CAST(cq + CASE WHEN 2 * cr > c_d OR (2 * cr = c_d AND cq % 2 = 1) THEN 1 ELSE 0 END AS DECIMAL(38,0)) * 0.01 AS avg_spend_per_customer,
       CAST(dq + CASE WHEN 2 * dr > d_d OR (2 * dr = d_d AND dq % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100 AS customer_share_pct,
       CAST(eq + CASE WHEN 2 * er > e_d OR (2 * er = e_d AND eq % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100 AS revenue_share_pct
FROM q
ORDER BY total_revenue DESC, segment"""

# Tiles over the lines before each of two dates, matched on the stored customer number.
SEGMENT_MIGRATION_SQL = "WITH " + CLEAN_NTILE_CTE + """,
dates(as_of) AS (VALUES (DATE '2023-01-01'), (DATE '2024-01-01')),
rfm AS (
  SELECT as_of, customer_id, as_of - CAST(max(invoice_ts) AS DATE) AS recency_days, count(DISTINCT invoice_no) AS orders,
         round(sum(line_total), 2) AS monetary_value
  FROM clean JOIN dates ON invoice_ts < as_of GROUP BY as_of, customer_id
),
tiles AS (
  SELECT *,
         ntile(5) OVER (PARTITION BY as_of ORDER BY recency_days DESC, customer_id) AS r_score,
         ntile(5) OVER (PARTITION BY as_of ORDER BY orders, customer_id) AS f_score,
         ntile(5) OVER (PARTITION BY as_of ORDER BY monetary_value, customer_id) AS m_score
  FROM rfm
),
states AS (
  SELECT as_of, customer_id, monetary_value,
""" + NTILE_SEGMENT_CASE + """
  FROM tiles
)
SELECT earlier.segment AS from_segment, later.segment AS to_segment, count(*) AS customers, sum(later.monetary_value) AS revenue_to
FROM (FROM states WHERE as_of = DATE '2024-01-01') later
LEFT JOIN (FROM states WHERE as_of = DATE '2023-01-01') earlier USING (customer_id)
GROUP BY ALL"""
