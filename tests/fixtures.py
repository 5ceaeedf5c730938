"""Small invented raw tables built by the tests (all values are made up)."""

from decimal import Decimal as D

from cohortmart.schemas import RAW_SCHEMAS


def raw_frames(spark, sales=(), customers=(), coupons=(), tax=(), spend=()):
    rows = {"online_sales": sales, "customer_data": customers, "discount_coupon": coupons,
            "tax_amount": tax, "marketing_spend": spend}
    return {n: spark.createDataFrame(list(r), RAW_SCHEMAS[n]) for n, r in rows.items()}


def sale(customer, tid, date, sku, category, qty, price, delivery, status, description=None):
    return (customer, tid, date, sku, description or f"Item {sku}", category, qty,
            None if price is None else D(str(price)), None if delivery is None else D(str(delivery)), status)


# The hand-worked example: two cohorts, a conflicted order, a rounding tie and unmatched lookups.
GOLDEN_SALES = [
    sale("9", "O1", "1/5/2019", "A", "Tools", 2, "10", "5", "Used"),
    sale("9", "O1", "1/5/2019", "B", "Toys", 1, "20", "5", " clicked "),
    sale("9", "O2", "02/10/2019", "A", "Tools", 1, "10", None, "no"),
    sale("10", "O3", "1/20/2019", "C", "Plants", 3, "0.335", "0", "Y"),
    sale("9", "O4", "2/11/2019", "A", "Tools", 1, "10", "0", "Used"),
    sale("10", "O4", "2/11/2019", "B", "Toys", 1, "20", "0", "Used"),
    sale("11", "O5", "2/15/2019", "B", "Toys", 1, "20", "2", "Not Used"),
    sale("11", "O6", "4/1/2019", "A", "Tools", 5, "10", "0", None),
]
GOLDEN_TAX = [("Tools", "10%"), ("Toys", " 18% ")]
GOLDEN_COUPONS = [("Jan", "Tools", "TOOL10", D("10")), ("feb", "Tools", "TOOL20", D("20")),
                  ("JAN", "Toys", "TOYS30", D("30"))]
GOLDEN_CUSTOMERS = [("9", "F", "Westvale", 10), ("10", "m", "Eastmere", 20), ("11", "FEMALE", "Lakemont", 30)]
GOLDEN_SPEND = [("1/5/2019", D("10"), D("5.005")), ("2/10/2019", D("0"), D("0")), ("3/1/2019", D("7"), D("3"))]


def golden(spark):
    return raw_frames(spark, GOLDEN_SALES, GOLDEN_CUSTOMERS, GOLDEN_COUPONS, GOLDEN_TAX, GOLDEN_SPEND)
