"""Customer-retention and revenue analytics for an online shop, on Spark.

Raw sales, customer, coupon, tax and advertising-spend files are loaded into a
raw layer, cleaned into a staging layer and shaped into a star schema (the mart).
KPIs, audits and report tables are DataFrame functions over the mart.
"""

__all__ = ["schemas"]
