"""Expected-result SQL (DuckDB dialect) for the line-level jobs, used to test them.

Each constant is one query over a view named ``invoice_lines``.  The shared
fragments are the typed scan and the two cleaning rules, written once here
in plain SQL so the tests compare Spark's plans with an independent engine.
"""

# Typed transaction columns of every stored line (NaN price becomes null).
TYPED_LINES_CTE = """
typed AS (
  SELECT invoice_no, stock_code, customer_id, invoice_ts, source_file,
         CAST(quantity AS DECIMAL(12,3)) AS quantity,
         CASE WHEN isnan(unit_price) THEN NULL ELSE TRY_CAST(unit_price AS DECIMAL(19,4)) END AS unit_price
  FROM invoice_lines
)"""

# SQL-style cleaning: customer present, positive quantity and price, invoice present and not 'C...'.
CLEAN_NTILE_CTE = TYPED_LINES_CTE + """,
clean AS (
  SELECT invoice_no, customer_id, invoice_ts, quantity, unit_price,
         CAST(quantity * unit_price AS DECIMAL(32,7)) AS line_total
  FROM typed
  WHERE customer_id IS NOT NULL AND customer_id <> '' AND quantity > 0 AND unit_price > 0
    AND invoice_no IS NOT NULL AND NOT starts_with(invoice_no, 'C')
)"""

# Script-style cleaning: integer-text customer numbers, missing invoice kept as 'nan'.
CLEAN_QUANTILE_CTE = TYPED_LINES_CTE + """,
clean AS (
  SELECT coalesce(invoice_no, 'nan') AS invoice_no,
         CAST(CAST(trunc(CAST(trim(customer_id) AS DECIMAL(38,10))) AS HUGEINT) AS VARCHAR) AS customer_id,
         invoice_ts, quantity, unit_price,
         CAST(quantity * unit_price AS DECIMAL(32,7)) AS line_total
  FROM typed
  WHERE customer_id IS NOT NULL AND customer_id <> ''
    AND (invoice_no IS NULL OR NOT starts_with(invoice_no, 'C'))
    AND quantity > 0 AND unit_price > 0
)"""

CLEAN_LINES_NTILE_SQL = "WITH " + CLEAN_NTILE_CTE + "\nSELECT * FROM clean"

CLEAN_LINES_QUANTILE_SQL = "WITH " + CLEAN_QUANTILE_CTE + "\nSELECT * FROM clean"

SCAN_INVOICE_LINES_SQL = (
    "WITH " + TYPED_LINES_CTE + """
SELECT invoice_no, customer_id, invoice_ts, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(32,7)) AS line_total
FROM typed"""
)

LINE_TOTALS_SQL = (
    "WITH " + TYPED_LINES_CTE + """
SELECT invoice_no, stock_code, CAST(quantity AS BIGINT) AS quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(32,7)) AS line_total
FROM typed"""
)

# First broken rule per line, both profiles, then counts per measure.
CLEANING_FUNNEL_SQL = (
    "WITH " + TYPED_LINES_CTE + """,
profiles(profile) AS (VALUES ('quantile'), ('ntile')),
judged AS (
  SELECT p.profile,
         CASE
           WHEN t.customer_id IS NULL OR t.customer_id = '' THEN 'no_customer'
           WHEN starts_with(t.invoice_no, 'C') OR (p.profile = 'ntile' AND t.invoice_no IS NULL) THEN 'cancelled'
           WHEN t.quantity IS NULL OR t.quantity <= 0 THEN 'quantity_not_positive'
           WHEN t.unit_price IS NULL OR t.unit_price <= 0 THEN 'price_not_positive'
         END AS reason,
         CASE WHEN p.profile = 'quantile'
              THEN CAST(CAST(trunc(CAST(trim(t.customer_id) AS DECIMAL(38,10))) AS HUGEINT) AS VARCHAR)
              ELSE t.customer_id END AS customer_id,
         CASE WHEN p.profile = 'quantile' THEN coalesce(t.invoice_no, 'nan') ELSE t.invoice_no END AS invoice_no,
         CAST(t.quantity * t.unit_price AS DECIMAL(32,7)) AS line_total
  FROM typed t CROSS JOIN profiles p
),
totals AS (
  SELECT profile,
         CAST(count(*) AS DECIMAL(38,7)) AS raw_rows,
         CAST(count(*) FILTER (WHERE reason = 'no_customer') AS DECIMAL(38,7)) AS no_customer,
         CAST(count(*) FILTER (WHERE reason = 'cancelled') AS DECIMAL(38,7)) AS cancelled,
         CAST(count(*) FILTER (WHERE reason = 'quantity_not_positive') AS DECIMAL(38,7)) AS quantity_not_positive,
         CAST(count(*) FILTER (WHERE reason = 'price_not_positive') AS DECIMAL(38,7)) AS price_not_positive,
         CAST(count(*) FILTER (WHERE reason IS NULL) AS DECIMAL(38,7)) AS clean_rows,
         CAST(count(DISTINCT customer_id) FILTER (WHERE reason IS NULL) AS DECIMAL(38,7)) AS customers,
         CAST(count(DISTINCT invoice_no) FILTER (WHERE reason IS NULL) AS DECIMAL(38,7)) AS invoices,
         CAST(coalesce(sum(line_total) FILTER (WHERE reason IS NULL), 0) AS DECIMAL(38,7)) AS revenue
  FROM judged GROUP BY profile
)
SELECT profile, measure, CAST(value AS DECIMAL(38,7)) AS value
FROM totals UNPIVOT (value FOR measure IN (
  raw_rows, no_customer, cancelled, quantity_not_positive, price_not_positive, clean_rows, customers, invoices, revenue))"""
)
