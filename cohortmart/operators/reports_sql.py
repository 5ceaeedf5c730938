"""Reference SQL (DuckDB dialect) for the report tables; see `kpis_sql` for the shared layers."""

from cohortmart.operators.kpis_sql import KPI_CTE
from cohortmart.operators.sqltext import money, ratio


def _report(body: str) -> str:
    return KPI_CTE + "\n" + body


DATASET_PROFILE_SQL = _report("""
SELECT s.*, m.spend_records FROM (
    SELECT min(transaction_date) AS first_date, max(transaction_date) AS last_date,
           CAST(count(*) AS BIGINT) AS line_items,
           CAST(count(DISTINCT transaction_id) AS BIGINT) AS transactions,
           CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
           CAST(count(DISTINCT product_category) AS BIGINT) AS categories
    FROM stg_online_sales) s
CROSS JOIN (SELECT CAST(count(*) AS BIGINT) AS spend_records FROM stg_marketing_spend) m""")

CONFLICT_DISTRIBUTION_SQL = _report(f"""
SELECT is_customer_id_conflicted, CAST(count(*) AS BIGINT) AS orders, {money("sum(order_revenue)")} AS revenue
FROM fact_orders GROUP BY 1""")

COHORT_HEATMAP_SQL = _report("""
SELECT cohort_month,
""" + ",\n".join(f"       CAST(max(CASE WHEN month_index = {k} THEN retention_pct END) AS DECIMAL(18,2)) AS m{k}"
                 for k in range(1, 7)) + """
FROM cohort_retention_rates GROUP BY cohort_month ORDER BY cohort_month""")

LIFECYCLE_RETENTION_CURVE_SQL = _report(f"""
SELECT month_index, CAST(sum(active_customers) AS BIGINT) AS active_customers,
       CAST(sum(cohort_customers) AS BIGINT) AS cohort_customers,
       {ratio("sum(active_customers)", "sum(cohort_customers)", 2, num_scale=0, scale_by=100)} AS retention_pct
FROM cohort_retention_rates GROUP BY month_index ORDER BY month_index""")

MONTH1_RETENTION_LIFT_SQL = _report(f"""
SELECT first_half, second_half,
       {ratio("second_half - first_half", "first_half", 4, den_scale=2)} AS relative_lift
FROM (SELECT
        CAST(max(CASE WHEN period_group = 'First Half (Jan–Jun)' THEN avg_month1_retention END) AS DECIMAL(18,2))
            AS first_half,
        CAST(max(CASE WHEN period_group = 'Second Half (Jul–Nov)' THEN avg_month1_retention END) AS DECIMAL(18,2))
            AS second_half
      FROM month1_retention_summary)""")

REVENUE_BY_PRODUCT_CATEGORY_SQL = _report(f"""
SELECT p.product_category, CAST(count(*) AS BIGINT) AS row_count, {money("sum(f.invoice_value)")} AS revenue
FROM fact_sales_line f LEFT JOIN dim_product p ON p.product_sku = f.product_sku
GROUP BY 1""")

REVENUE_BY_CUSTOMER_LOCATION_SQL = _report(f"""
SELECT c.location, c.gender, CAST(count(*) AS BIGINT) AS row_count, {money("sum(o.order_revenue)")} AS revenue
FROM fact_orders o LEFT JOIN dim_customer c ON c.customer_id = o.customer_id
GROUP BY 1, 2""")

REVENUE_BY_YEAR_MONTH_SQL = _report(f"""
SELECT d.year_month, CAST(count(*) AS BIGINT) AS row_count, {money("sum(o.order_revenue)")} AS revenue
FROM fact_orders o LEFT JOIN dim_date d ON d.date = o.transaction_date
GROUP BY 1""")

SPEND_BY_CHANNEL_MONTH_SQL = _report(f"""
SELECT d.year_month, m.channel, CAST(count(*) AS BIGINT) AS row_count, {money("sum(m.spend)")} AS spend
FROM fact_marketing_daily m LEFT JOIN dim_date d ON d.date = m.spend_date
GROUP BY 1, 2""")

COHORT_REVENUE_SQL = KPI_CTE + f""",
cm AS (
    SELECT o.customer_id, CAST(date_trunc('month', o.transaction_date) AS DATE) AS m,
           sum(o.order_revenue) AS revenue
    FROM clean_orders o WHERE o.customer_id IS NOT NULL AND o.transaction_date IS NOT NULL
    GROUP BY 1, 2
),
per AS (
    SELECT f.cohort_month,
           CAST(12 * (year(cm.m) - year(f.cohort_month)) + (month(cm.m) - month(f.cohort_month)) AS INTEGER)
               AS month_index,
           CAST(count(*) AS BIGINT) AS active_customers, sum(cm.revenue) AS revenue
    FROM cm JOIN first_purchase f ON f.customer_id = cm.customer_id
    GROUP BY 1, 2
),
cum AS (
    SELECT p.*, s.active_customers AS cohort_customers,
           sum(p.revenue) OVER (PARTITION BY p.cohort_month ORDER BY p.month_index
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
    FROM per p JOIN per s ON s.cohort_month = p.cohort_month AND s.month_index = 0
)
SELECT cohort_month, month_index, active_customers, cohort_customers, {money("revenue")} AS revenue,
       {money("cumulative")} AS cumulative_revenue,
       {ratio("cumulative", "cohort_customers", 2)} AS revenue_per_cohort_customer
FROM cum ORDER BY cohort_month, month_index"""

COUPON_DISCOUNT_BY_MONTH_SQL = _report(f"""
SELECT month_start_date, lines, discounted_lines, {money("gross")} AS gross_value, {money("discount")} AS discount_value,
       {money("invoice")} AS invoice_value,
       {ratio(money("discount"), money("gross"), 4, den_scale=2)} AS discount_share
FROM (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start_date,
             CAST(count(*) AS BIGINT) AS lines,
             CAST(count(*) FILTER (WHERE discount_rate_applied > 0) AS BIGINT) AS discounted_lines,
             sum(CAST(quantity AS DECIMAL(38,0)) * avg_price) AS gross,
             sum(CAST(quantity AS DECIMAL(38,0)) * avg_price * discount_rate_applied) AS discount,
             sum(invoice_value) AS invoice
      FROM fact_sales_line GROUP BY 1)
ORDER BY month_start_date NULLS LAST""")
