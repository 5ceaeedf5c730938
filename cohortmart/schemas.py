"""Fixed schemas of the five raw inputs and the typed layers built from them.

Raw columns bind by position and are never inferred. Money stays an exact
decimal end to end; doubles appear only in the approximate and model queries.
"""

from pyspark.sql import types as T

MONEY_IN = T.DecimalType(12, 4)      # raw prices, delivery, spend
MONEY = T.DecimalType(18, 2)         # rounded money in the mart
PCT = T.DecimalType(5, 2)            # coupon percentage, 20 means 20%
RATE = T.DecimalType(5, 4)           # tax and discount rates, 0.18 means 18%
APPLIED_RATE = T.DecimalType(10, 4)  # discount rate as stored on a priced line
SHARE = T.DecimalType(18, 4)         # 0-1 shares rounded to 4 places

RAW_ONLINE_SALES = T.StructType([
    T.StructField("customerid", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("product_sku", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("avg_price", MONEY_IN),
    T.StructField("delivery_charges", MONEY_IN),
    T.StructField("coupon_status", T.StringType()),
])

RAW_CUSTOMER_DATA = T.StructType([
    T.StructField("customerid", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("tenure_months", T.IntegerType()),
])

RAW_DISCOUNT_COUPON = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("coupon_code", T.StringType()),
    T.StructField("discount_pct", PCT),
])

RAW_TAX_AMOUNT = T.StructType([
    T.StructField("product_category", T.StringType()),
    T.StructField("gst", T.StringType()),
])

RAW_MARKETING_SPEND = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("offline_spend", MONEY_IN),
    T.StructField("online_spend", MONEY_IN),
])

# Raw table name -> schema, in load order.
RAW_SCHEMAS = {
    "online_sales": RAW_ONLINE_SALES,
    "customer_data": RAW_CUSTOMER_DATA,
    "discount_coupon": RAW_DISCOUNT_COUPON,
    "tax_amount": RAW_TAX_AMOUNT,
    "marketing_spend": RAW_MARKETING_SPEND,
}

# Staging table built from each raw table.
STAGING_OF = {
    "online_sales": "stg_online_sales",
    "customer_data": "stg_customer_data",
    "discount_coupon": "stg_discount_coupon",
    "tax_amount": "stg_tax_amount",
    "marketing_spend": "stg_marketing_spend",
}

# Primary keys checked before a mart table is replaced.
MART_KEYS = {
    "dim_customer": ("customer_id",),
    "dim_product": ("product_sku",),
    "fact_sales_line": ("transaction_id", "product_sku"),
    "fact_orders": ("transaction_id",),
    "fact_marketing_daily": ("spend_date", "channel"),
}
