"""The 14 KPIs as SQL views over the mart, for clients that only speak SQL.

Each gives the rows of the KPI of the same name in `operators.kpis`.
"""

from cohortmart.operators.kpis import (FIRST_HALF_END, FIRST_HALF_LABEL, FIRST_HALF_START, ORDER_BUCKETS, RETENTION_HORIZON,
                                       SECOND_HALF_LABEL)


def _money(value: str) -> str:
    return f"CAST(round({value}, 2) AS DECIMAL(18,2))"


def _ratio(part: str, whole: str, places: int, scale: int = 1) -> str:
    part = f"CAST(CAST({part} AS DECIMAL(22,4)) * {scale} AS DECIMAL(22,4))"
    return f"CAST(round(try_divide({part}, nullif(CAST({whole} AS DECIMAL(22,4)), 0)), {places}) AS DECIMAL(18,{places}))"


CLEAN = "mart.fact_orders WHERE NOT is_customer_id_conflicted"
CUSTOMER_MONTHS = f"""WITH months AS (
    SELECT customer_id, trunc(transaction_date, 'month') AS month, count(transaction_id) AS orders,
           sum(order_revenue) AS revenue, count(order_revenue) AS revenues
    FROM {CLEAN} AND customer_id IS NOT NULL GROUP BY ALL),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM months)
"""
SPEND = f"(SELECT trunc(spend_date, 'month') AS month, {_money('sum(spend)')} AS marketing_spend FROM mart.fact_marketing_daily GROUP BY 1)"
REVENUE = f"(SELECT trunc(transaction_date, 'month') AS month, {_money('sum(order_revenue)')} AS revenue FROM {CLEAN} GROUP BY 1)"
BUCKET = "CASE " + " ".join(
    f"WHEN total_orders BETWEEN {low} AND {high} THEN {key}" for key, _, low, high in ORDER_BUCKETS if low) + f" ELSE {ORDER_BUCKETS[-1][0]} END"
BUCKET_LABEL = "CASE bucket " + " ".join(f"WHEN {key} THEN '{label}'" for key, label, _, _ in ORDER_BUCKETS) + " END"

#: In this order, as later views read earlier ones.
KPI_VIEWS = {
    "vw_monthly_revenue_new_vs_existing": CUSTOMER_MONTHS + f"""
        SELECT month AS month_start_date, date_format(month, 'MMM yyyy') AS month_label_en, date_format(month, 'yyyy-MM') AS year_month,
               if(month = cohort_month, 'New', 'Existing') AS customer_type, count(*) AS customers, sum(orders) AS orders,
               {_money('sum(revenue)')} AS revenue, {_ratio('sum(revenue)', 'sum(revenues)', 2)} AS avg_order_value
        FROM cohorts GROUP BY 1, 2, 3, 4 ORDER BY month_start_date NULLS LAST, customer_type""",
    "vw_cohort_retention": CUSTOMER_MONTHS + """
        SELECT cohort_month, 12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month) AS month_index,
               count(*) AS active_customers
        FROM cohorts GROUP BY 1, 2 ORDER BY cohort_month NULLS LAST, month_index NULLS LAST""",
    "vw_cohort_retention_rates": f"""
        SELECT r.cohort_month, r.month_index, r.active_customers, s.active_customers AS cohort_customers,
               {_ratio('r.active_customers', 's.active_customers', 2, 100)} AS retention_pct
        FROM vw_cohort_retention r JOIN vw_cohort_retention s ON s.cohort_month = r.cohort_month AND s.month_index = 0
        WHERE r.month_index BETWEEN 0 AND {RETENTION_HORIZON} ORDER BY 1, 2""",
    "vw_exec_kpis": f"""
        SELECT count(transaction_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
               {_money('sum(order_revenue)')} AS total_revenue, {_ratio('sum(order_revenue)', 'count(order_revenue)', 2)} AS avg_order_value
        FROM {CLEAN}""",
    "vw_month1_retention_trend": """
        SELECT cohort_month, date_format(cohort_month, 'MMM yyyy') AS cohort_month_label, retention_pct
        FROM vw_cohort_retention_rates WHERE month_index = 1 ORDER BY cohort_month""",
    "vw_monthly_marketing_efficiency": f"""
        SELECT r.month AS month_start_date, date_format(r.month, 'MMM yyyy') AS month_label_en, revenue, marketing_spend,
               {_ratio('revenue', 'marketing_spend', 2)} AS roas
        FROM {REVENUE} r LEFT JOIN {SPEND} s ON s.month = r.month ORDER BY month_start_date NULLS LAST""",
    "vw_marketing_summary": f"""
        SELECT {_money('sum(revenue)')} AS total_revenue, {_money('sum(marketing_spend)')} AS total_marketing_spend,
               {_ratio('sum(revenue)', 'sum(marketing_spend)', 2)} AS overall_roas
        FROM vw_monthly_marketing_efficiency""",
    "vw_month1_retention_summary": f"""
        SELECT if(cohort_month BETWEEN DATE'{FIRST_HALF_START}' AND DATE'{FIRST_HALF_END}', '{FIRST_HALF_LABEL}', '{SECOND_HALF_LABEL}')
                   AS period_group, {_ratio('sum(retention_pct)', 'count(retention_pct)', 2)} AS avg_month1_retention
        FROM vw_month1_retention_trend GROUP BY 1""",
    "vw_customer_lifetime_stats": f"""
        SELECT customer_id, count(transaction_id) AS total_orders, {_money('sum(order_revenue)')} AS lifetime_revenue
        FROM {CLEAN} GROUP BY customer_id""",
    "vw_repeat_revenue_split": f"""
        SELECT if(total_orders = 1, 'One-Time Buyers', 'Repeat Buyers') AS customer_type, {_money('sum(lifetime_revenue)')} AS revenue
        FROM vw_customer_lifetime_stats GROUP BY 1""",
    "vw_customer_order_buckets": f"""
        WITH buckets AS (SELECT {BUCKET} AS bucket, count(*) AS customers, {_money('sum(lifetime_revenue)')} AS revenue
                         FROM vw_customer_lifetime_stats GROUP BY 1)
        SELECT bucket AS bucket_sort, {BUCKET_LABEL} AS order_bucket, customers AS customer_count, revenue,
               {_ratio('customers', 'sum(customers) OVER ()', 4)} AS pct_customers, {_ratio('revenue', 'sum(revenue) OVER ()', 4)} AS pct_revenue
        FROM buckets ORDER BY bucket_sort""",
    "vw_customer_repeat_summary": f"""
        SELECT count(*) AS total_customers, count_if(total_orders = 1) AS one_time_customers, count_if(total_orders > 1) AS repeat_customers,
               {_ratio('count_if(total_orders > 1)', 'count(*)', 4)} AS pct_repeat_customers
        FROM vw_customer_lifetime_stats""",
    "vw_repeat_revenue_summary": f"""
        SELECT {_ratio('sum(if(total_orders > 1, lifetime_revenue, 0))', 'sum(lifetime_revenue)', 4)} AS pct_revenue_repeat
        FROM vw_customer_lifetime_stats""",
    "vw_customer_avg_orders": f"""
        SELECT {_ratio('sum(total_orders)', 'count(*)', 2)} AS avg_orders_per_customer FROM vw_customer_lifetime_stats""",
}
