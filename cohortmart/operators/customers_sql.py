"""Reference SQL (DuckDB dialect) for the customer and basket analyses; see `kpis_sql` for the shared layers."""

from cohortmart.operators.kpis_sql import KPI_CTE
from cohortmart.operators.sqltext import money

DATED_CTE = KPI_CTE + """,
dated AS (
    SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start_date
    FROM clean_orders WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
),
active AS (
    SELECT customer_id, month_start_date, coalesce(sum(order_revenue), 0) AS revenue FROM dated GROUP BY ALL
)"""

REPEAT_PURCHASE_TIMING_SQL = DATED_CTE + """,
placed AS (
    SELECT customer_id, transaction_date, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date) AS nth
    FROM dated WHERE transaction_id IS NOT NULL
),
timed AS (
    SELECT a.customer_id, b.customer_id IS NOT NULL AS repeats,
           coalesce(b.transaction_date, (SELECT max(transaction_date) FROM placed)) - a.transaction_date AS days
    FROM placed a LEFT JOIN placed b ON b.customer_id = a.customer_id AND b.nth = 2 WHERE a.nth = 1
),
steps AS (
    SELECT CAST(d.days AS INTEGER) AS days, (SELECT count(*) FROM timed t WHERE t.days >= d.days) AS at_risk, count(*) AS repeats
    FROM timed d WHERE repeats GROUP BY d.days
)
SELECT days, at_risk, repeats, product(1 - repeats / at_risk) OVER (ORDER BY days) AS not_repeated FROM steps ORDER BY days"""

CUSTOMER_RFM_SCORES_SQL = DATED_CTE + """,
latest AS (SELECT max(transaction_date) AS day FROM clean_orders),
measured AS (
    SELECT s.customer_id, CAST((SELECT day FROM latest) - (SELECT max(transaction_date) FROM dated d WHERE d.customer_id = s.customer_id)
               AS INTEGER) AS recency_days, s.total_orders AS frequency, s.lifetime_revenue AS monetary
    FROM customer_lifetime_stats s WHERE s.customer_id IS NOT NULL
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM measured"""

REVENUE_CHANGE_BRIDGE_SQL = DATED_CTE + f""",
months AS (
    SELECT CAST(m AS DATE) AS m
    FROM (SELECT unnest(generate_series(min(month_start_date), max(month_start_date), INTERVAL 1 MONTH)) AS m FROM active)
),
pairs AS (
    SELECT m, c.customer_id, min(a.month_start_date) < m AS known,
           max(CASE WHEN a.month_start_date = m THEN revenue END) AS now,
           max(CASE WHEN a.month_start_date = m - INTERVAL 1 MONTH THEN revenue END) AS before
    FROM months CROSS JOIN (SELECT DISTINCT customer_id FROM active) c
    JOIN active a ON a.customer_id = c.customer_id AND a.month_start_date <= m GROUP BY m, c.customer_id
)
SELECT m AS month_start_date,
       {money("coalesce(sum(before), 0)")} AS opening_revenue,
       {money("coalesce(sum(now) FILTER (NOT known), 0)")} AS new_revenue,
       {money("coalesce(sum(now) FILTER (known AND before IS NULL), 0)")} AS returning_revenue,
       {money("coalesce(sum(now - before) FILTER (now > before), 0)")} AS expansion,
       {money("coalesce(sum(now - before) FILTER (now < before), 0)")} AS contraction,
       {money("coalesce(-sum(before) FILTER (now IS NULL), 0)")} AS absent_revenue,
       {money("coalesce(sum(now), 0)")} AS closing_revenue
FROM pairs GROUP BY m ORDER BY m"""

CUSTOMER_REACTIVATION_SQL = DATED_CTE + f""",
marked AS (
    SELECT *, coalesce(date_diff('month', lag(month_start_date) OVER (PARTITION BY customer_id ORDER BY month_start_date),
                                 month_start_date) > 3, false) AS back
    FROM active
)
SELECT month_start_date, count(*) AS active_customers, count(*) FILTER (back) AS reactivated_customers,
       {money("coalesce(sum(revenue) FILTER (back), 0)")} AS reactivated_revenue
FROM marked GROUP BY month_start_date ORDER BY month_start_date"""

PRODUCT_AFFINITY_SQL = KPI_CTE + """,
held AS (
    SELECT DISTINCT l.transaction_id, l.product_sku FROM fact_sales_line l JOIN clean_orders o ON o.transaction_id = l.transaction_id
    WHERE l.product_sku IS NOT NULL
),
counts AS (SELECT product_sku, count(*) AS orders FROM held GROUP BY 1)
SELECT p.*, a.orders AS orders_a, b.orders AS orders_b, orders_together / a.orders AS confidence_a_to_b,
       orders_together / b.orders AS confidence_b_to_a,
       orders_together * (SELECT count(DISTINCT transaction_id) FROM held) / (a.orders * b.orders) AS lift
FROM (SELECT x.product_sku AS product_a, y.product_sku AS product_b, count(*) AS orders_together
      FROM held x JOIN held y ON x.transaction_id = y.transaction_id AND x.product_sku < y.product_sku GROUP BY 1, 2) p
JOIN counts a ON a.product_sku = product_a JOIN counts b ON b.product_sku = product_b"""
