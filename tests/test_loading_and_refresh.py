"""CSV loading, the full refresh with its key checks, and views that follow the mart."""

import os
from decimal import Decimal as D

import pytest
from cohortmart.plans.refresh import full_refresh, publish_kpi_views
from cohortmart.sources import csv
from cohortmart.sources.warehouse import Warehouse

HEADERS = {
    "online_sales": "customerid,transaction_id,transaction_date,product_sku,product_description,product_category,"
                    "quantity,avg_price,delivery_charges,coupon_status",
    "customer_data": "customerid,gender,location,tenure_months",
    "discount_coupon": "month,product_category,coupon_code,discount_pct",
    "tax_amount": "product_category,gst",
    "marketing_spend": "date,offline_spend,online_spend",
}

# Invented source files: a quoted description with a comma and doubled quotes, padding, blanks.
FILES = {
    "online_sales": [
        '9,O1,1/5/2019,A,"Mug, ""large""",Tools,2,10,5,Used',
        '9,O1,1/5/2019,B,Señor Toy,Toys,1,20,5, clicked ',
        ' 10,O2,1/20/2019,C,Plant,Plants,3,0.335,,""',
    ],
    "customer_data": ["9,F,Westvale,10", "10, m ,Eastmere,20"],
    "discount_coupon": ["Jan,Tools,TOOL10,10", "JAN,Toys,TOYS30,30"],
    "tax_amount": ["Tools,10%", "Toys, 18% "],
    "marketing_spend": ["1/5/2019,10,5.005", "1/20/2019,7,3"],
}
BOM = {"customer_data", "tax_amount"}


def write_sources(folder, files=FILES):
    paths = {}
    for name, lines in files.items():
        os.makedirs(f"{folder}/{name}", exist_ok=True)
        path = f"{folder}/{name}/part-0.csv"
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(("﻿" if name in BOM else "") + HEADERS[name] + "\n" + "\n".join(lines) + "\n")
        paths[name] = f"{folder}/{name}"
    return paths


def test_load_keeps_text_and_turns_empty_fields_into_null(spark, scratch_dir):
    paths = write_sources(f"{scratch_dir}/src")
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    sales = csv.load_online_sales(spark, wh, paths["online_sales"]).collect()
    assert sorted(r.product_description for r in sales) == ["Mug, \"large\"", "Plant", "Señor Toy"]
    third = [r for r in sales if r.product_sku == "C"][0]
    assert (third.customerid, third.delivery_charges, third.coupon_status) == (" 10", None, None)
    assert third.avg_price == D("0.3350")
    customers = csv.load_customer_data(spark, wh, paths["customer_data"]).collect()
    assert sorted(r.customerid for r in customers) == ["10", "9"]
    tax = csv.load_tax_amount(spark, wh, paths["tax_amount"]).collect()
    assert sorted(r.gst for r in tax) == [" 18% ", "10%"]
    again = csv.load_online_sales(spark, wh, paths["online_sales"])
    assert again.count() == 3


def test_load_fails_on_a_field_that_does_not_fit(spark, scratch_dir):
    bad = dict(FILES, online_sales=["9,O1,1/5/2019,A,Mug,Tools,two,10,5,Used"])
    paths = write_sources(f"{scratch_dir}/src", bad)
    with pytest.raises(Exception):
        csv.load_online_sales(spark, Warehouse(spark, f"{scratch_dir}/wh"), paths["online_sales"])


def test_full_refresh_twice_and_views_follow_the_mart(spark, scratch_dir):
    paths = write_sources(f"{scratch_dir}/src")
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    first = {r.table_name: r.row_count for r in full_refresh(spark, paths, wh).collect()}
    assert len(first) == 16
    assert first["raw.online_sales"] == 3 and first["mart.fact_orders"] == 2 and first["mart.dim_date"] == 2
    assert first["mart.fact_marketing_daily"] == 4
    second = {r.table_name: r.row_count for r in full_refresh(spark, paths, wh).collect()}
    assert second == first
    views = {r.view_name: r.row_count for r in publish_kpi_views(wh).collect()}
    assert len(views) == 14 and views["vw_exec_kpis"] == 1
    assert spark.table("vw_exec_kpis").collect()[0].total_orders == 2
    more = dict(FILES, online_sales=FILES["online_sales"] + ['11,O3,2/1/2019,A,"Mug, ""large""",Tools,1,10,0,no'])
    full_refresh(spark, write_sources(f"{scratch_dir}/src2", more), wh)
    assert spark.table("vw_exec_kpis").collect()[0].total_orders == 3
    assert spark.sql("SELECT count(*) FROM mart.fact_orders").collect()[0][0] == 3


def test_broken_key_is_reported_and_the_table_keeps_every_row(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    repeated = dict(FILES, customer_data=FILES["customer_data"] + ["9,F,Westvale,11"])
    written = {r.table_name: (r.row_count, r.key_violations)
               for r in full_refresh(spark, write_sources(f"{scratch_dir}/src", repeated), wh).collect()}
    assert written["mart.dim_customer"] == (3, 1)
    assert written["mart.fact_orders"] == (2, 0)
    assert written["mart.dim_date"] == (2, None) and written["raw.customer_data"] == (3, None)
