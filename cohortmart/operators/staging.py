"""Staging: clean and type every raw row, keeping every row.

Each function is a single projection, so Spark fuses it with the scan: no
shuffle, and filters on staged columns still reach the Parquet reader.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmart.functions import clean_text, coupon_status, month_number, parse_mdy_date, title_case, trim_spaces


def stg_online_sales(raw: DataFrame) -> DataFrame:
    """Sales lines with cleaned ids and text, a parsed date and a normalised coupon status."""
    return raw.select(
        clean_text(F.col("customerid")).alias("customer_id"),
        clean_text(F.col("transaction_id")).alias("transaction_id"),
        parse_mdy_date(F.col("transaction_date")).alias("transaction_date"),
        clean_text(F.col("product_sku")).alias("product_sku"),
        clean_text(F.col("product_description")).alias("product_description"),
        clean_text(F.col("product_category")).alias("product_category"),
        F.col("quantity").cast("int").alias("quantity"),
        F.col("avg_price").cast("decimal(12,4)").alias("avg_price"),
        F.col("delivery_charges").cast("decimal(12,4)").alias("delivery_charges"),
        coupon_status(F.col("coupon_status")).alias("coupon_status"),
    )


def stg_customer_data(raw: DataFrame) -> DataFrame:
    """Customer rows with cleaned id and location and a title-cased gender ('' stays '')."""
    return raw.select(
        clean_text(F.col("customerid")).alias("customer_id"),
        title_case(trim_spaces(F.col("gender"))).alias("gender"),
        clean_text(F.col("location")).alias("location"),
        F.col("tenure_months").cast("int").alias("tenure_months"),
    )


def stg_discount_coupon(raw: DataFrame) -> DataFrame:
    """Coupon rows with cleaned text and the month name turned into 1-12 (else NULL)."""
    return raw.select(
        clean_text(F.col("month")).alias("month_name"),
        month_number(F.col("month")).alias("month_num"),
        clean_text(F.col("product_category")).alias("product_category"),
        clean_text(F.col("coupon_code")).alias("coupon_code"),
        F.col("discount_pct").cast("decimal(5,2)").alias("discount_pct"),
    )


def gst_rate(gst) -> F.Column:
    """'18%' or ' 18% ' -> 0.18 exactly; NULL stays NULL; non-numeric text raises."""
    digits = F.regexp_replace(trim_spaces(gst), "%", "")
    number = digits.try_cast("decimal(20,6)")
    failure = F.raise_error(F.concat(F.lit("tax rate is not a number: "), gst)).cast("decimal(20,6)")
    rate = F.coalesce(number, failure) / F.lit(100).cast("decimal(3,0)")
    return F.when(gst.isNotNull(), rate.cast("decimal(5,4)"))


def stg_tax_amount(raw: DataFrame) -> DataFrame:
    """Tax rows with a cleaned category and the percentage text as a rate."""
    return raw.select(
        clean_text(F.col("product_category")).alias("product_category"),
        gst_rate(F.col("gst")).alias("gst_rate"),
    )


def stg_marketing_spend(raw: DataFrame) -> DataFrame:
    """Daily spend rows with a parsed date; both channel amounts unchanged."""
    return raw.select(
        parse_mdy_date(F.col("date")).alias("spend_date"),
        F.col("offline_spend").cast("decimal(12,4)").alias("offline_spend"),
        F.col("online_spend").cast("decimal(12,4)").alias("online_spend"),
    )
