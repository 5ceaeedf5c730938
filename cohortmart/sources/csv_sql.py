"""Reference SQL (DuckDB dialect) for the CSV loads: the table as written to files and read back.

Text round-trips unchanged except that an empty text field reads as NULL.
"""

from cohortmart.schemas import RAW_SCHEMAS
from pyspark.sql import types as T


def _loaded(name: str) -> str:
    cols = [f"nullif({f.name}, '') AS {f.name}" if isinstance(f.dataType, T.StringType) else f.name
            for f in RAW_SCHEMAS[name].fields]
    return f"SELECT {', '.join(cols)} FROM {name}"


LOAD_ONLINE_SALES_CSV_SQL = _loaded("online_sales")
LOAD_CUSTOMER_DATA_CSV_SQL = _loaded("customer_data")
LOAD_DISCOUNT_COUPON_CSV_SQL = _loaded("discount_coupon")
LOAD_TAX_AMOUNT_CSV_SQL = _loaded("tax_amount")
LOAD_MARKETING_SPEND_CSV_SQL = _loaded("marketing_spend")
