"""Reference SQL (DuckDB dialect) for the staging and mart tables.

Each constant is a complete query over the raw tables registered as views
under their own names (online_sales, customer_data, discount_coupon,
tax_amount, marketing_spend). Tests run it next to the Spark job and compare.
`LAYERS_CTE` is the shared WITH clause the KPI, report and audit SQL builds on.
"""

from cohortmart.operators.sqltext import money

_MDY = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"

STAGING_CTE = f"""
stg_online_sales AS (
    SELECT
        nullif(trim(customerid, ' '), '') AS customer_id,
        nullif(trim(transaction_id, ' '), '') AS transaction_id,
        CASE WHEN regexp_full_match(transaction_date, '{_MDY}')
             THEN CAST(strptime(transaction_date, '%m/%d/%Y') AS DATE) END AS transaction_date,
        nullif(trim(product_sku, ' '), '') AS product_sku,
        nullif(trim(product_description, ' '), '') AS product_description,
        nullif(trim(product_category, ' '), '') AS product_category,
        CAST(quantity AS INTEGER) AS quantity,
        CAST(avg_price AS DECIMAL(12,4)) AS avg_price,
        CAST(delivery_charges AS DECIMAL(12,4)) AS delivery_charges,
        CASE WHEN coupon_status IS NULL THEN NULL
             WHEN lower(trim(coupon_status, ' ')) IN ('used', 'yes', 'y') THEN 'Used'
             WHEN lower(trim(coupon_status, ' ')) = 'clicked' THEN 'Clicked'
             WHEN lower(trim(coupon_status, ' ')) IN ('not used', 'no', 'n') THEN 'Not Used'
             ELSE trim(coupon_status, ' ') END AS coupon_status
    FROM online_sales
),
stg_customer_data AS (
    SELECT
        nullif(trim(customerid, ' '), '') AS customer_id,
        CASE WHEN gender IS NOT NULL THEN array_to_string(list_transform(
            regexp_extract_all(trim(gender, ' '), '[\\pL\\pN]+|[^\\pL\\pN]+'),
            lambda w: upper(w[1]) || lower(w[2:])), '') END AS gender,
        nullif(trim(location, ' '), '') AS location,
        CAST(tenure_months AS INTEGER) AS tenure_months
    FROM customer_data
),
stg_discount_coupon AS (
    SELECT
        nullif(trim(month, ' '), '') AS month_name,
        CAST(CASE upper(trim(month, ' '))
            WHEN 'JAN' THEN 1 WHEN 'FEB' THEN 2 WHEN 'MAR' THEN 3 WHEN 'APR' THEN 4
            WHEN 'MAY' THEN 5 WHEN 'JUN' THEN 6 WHEN 'JUL' THEN 7 WHEN 'AUG' THEN 8
            WHEN 'SEP' THEN 9 WHEN 'OCT' THEN 10 WHEN 'NOV' THEN 11 WHEN 'DEC' THEN 12 END AS INTEGER) AS month_num,
        nullif(trim(product_category, ' '), '') AS product_category,
        nullif(trim(coupon_code, ' '), '') AS coupon_code,
        CAST(discount_pct AS DECIMAL(5,2)) AS discount_pct
    FROM discount_coupon
),
stg_tax_amount AS (
    SELECT
        nullif(trim(product_category, ' '), '') AS product_category,
        CAST(CAST(replace(trim(gst, ' '), '%', '') AS DECIMAL(20,6)) * 0.01 AS DECIMAL(5,4)) AS gst_rate
    FROM tax_amount
),
stg_marketing_spend AS (
    SELECT
        CASE WHEN regexp_full_match(date, '{_MDY}')
             THEN CAST(strptime(date, '%m/%d/%Y') AS DATE) END AS spend_date,
        CAST(offline_spend AS DECIMAL(12,4)) AS offline_spend,
        CAST(online_spend AS DECIMAL(12,4)) AS online_spend
    FROM marketing_spend
)"""

_DISCOUNT = ("CASE WHEN s.coupon_status IN ('Used', 'Clicked') "
             "THEN CAST(coalesce(c.discount_pct, 0) * 0.01 AS DECIMAL(5,4)) ELSE CAST(0 AS DECIMAL(5,4)) END")

MART_CTE = f"""
dim_date AS (
    SELECT DISTINCT
        transaction_date AS date,
        CAST(year(transaction_date) AS INTEGER) AS year,
        CAST(month(transaction_date) AS INTEGER) AS month_num,
        strftime(transaction_date, '%b') AS month_name,
        strftime(transaction_date, '%Y-%m') AS year_month,
        CAST(date_trunc('month', transaction_date) AS DATE) AS month_start_date
    FROM stg_online_sales
),
dim_customer AS (
    SELECT customer_id, gender, location, tenure_months FROM stg_customer_data
),
dim_product AS (
    SELECT DISTINCT product_sku, product_description, product_category
    FROM stg_online_sales WHERE product_sku IS NOT NULL
),
fact_sales_line AS (
    SELECT
        s.transaction_id, s.product_sku, s.customer_id, s.transaction_date,
        s.quantity, s.avg_price, s.delivery_charges,
        t.gst_rate,
        CAST({_DISCOUNT} AS DECIMAL(10,4)) AS discount_rate_applied,
        {money(f"CAST(s.quantity AS DECIMAL(38,0)) * s.avg_price * CAST(1 - {_DISCOUNT} AS DECIMAL(6,4))"
               " * CAST(1 + coalesce(t.gst_rate, 0) AS DECIMAL(6,4)) + coalesce(s.delivery_charges, 0)")}
            AS invoice_value
    FROM stg_online_sales s
    LEFT JOIN stg_tax_amount t ON t.product_category = s.product_category
    LEFT JOIN stg_discount_coupon c
        ON c.product_category = s.product_category AND c.month_num = month(s.transaction_date)
),
fact_orders AS (
    SELECT
        transaction_id,
        min(customer_id) AS customer_id,
        min(transaction_date) AS transaction_date,
        {money("sum(invoice_value)")} AS order_revenue,
        CAST(sum(quantity) AS BIGINT) AS items_qty,
        CAST(count(DISTINCT product_sku) AS BIGINT) AS distinct_skus,
        CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_variants,
        count(DISTINCT customer_id) > 1 AS is_customer_id_conflicted
    FROM fact_sales_line
    GROUP BY transaction_id
),
fact_marketing_daily AS (
    SELECT spend_date, 'Offline' AS channel, {money("offline_spend")} AS spend FROM stg_marketing_spend
    UNION ALL
    SELECT spend_date, 'Online' AS channel, {money("online_spend")} AS spend FROM stg_marketing_spend
)"""

LAYERS_CTE = "WITH " + STAGING_CTE.strip() + ",\n" + MART_CTE.strip()


def _select(body: str) -> str:
    return LAYERS_CTE + "\n" + body


STG_ONLINE_SALES_SQL = _select("SELECT * FROM stg_online_sales")
STG_CUSTOMER_DATA_SQL = _select("SELECT * FROM stg_customer_data")
STG_DISCOUNT_COUPON_SQL = _select("SELECT * FROM stg_discount_coupon")
STG_TAX_AMOUNT_SQL = _select("SELECT * FROM stg_tax_amount")
STG_MARKETING_SPEND_SQL = _select("SELECT * FROM stg_marketing_spend")
DIM_DATE_SQL = _select("SELECT * FROM dim_date ORDER BY date NULLS LAST")
DIM_CUSTOMER_SQL = _select("SELECT * FROM dim_customer")
DIM_PRODUCT_SQL = _select("SELECT * FROM dim_product")
FACT_SALES_LINE_SQL = _select("SELECT * FROM fact_sales_line")
FACT_ORDERS_SQL = _select("SELECT * FROM fact_orders")
FACT_MARKETING_DAILY_SQL = _select("SELECT * FROM fact_marketing_daily")

_KEY_CHECK = """
SELECT '{table}' AS table_name, CAST({k1} AS VARCHAR) AS key_1, {k2} AS key_2,
       CASE WHEN bool_or({null_test}) THEN 'null key' ELSE 'repeated key' END AS violation,
       CAST(count(*) AS BIGINT) AS row_count
FROM {table} GROUP BY {group}
HAVING bool_or({null_test}) OR count(*) > 1"""


def _key_check(table, k1, k2=None):
    null_test = f"{k1} IS NULL" + (f" OR {k2} IS NULL" if k2 else "")
    return _KEY_CHECK.format(table=table, k1=k1, k2=f"CAST({k2} AS VARCHAR)" if k2 else "CAST(NULL AS VARCHAR)",
                             null_test=null_test, group=k1 + (f", {k2}" if k2 else ""))


PRIMARY_KEY_VIOLATIONS_SQL = _select("\nUNION ALL".join([
    _key_check("dim_customer", "customer_id"),
    _key_check("dim_product", "product_sku"),
    _key_check("fact_sales_line", "transaction_id", "product_sku"),
    _key_check("fact_orders", "transaction_id"),
    _key_check("fact_marketing_daily", "spend_date", "channel"),
]))
