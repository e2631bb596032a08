"""Master versions and sales enriched as of their delivery date, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from tillstar.operators import history
from tillstar.operators.cleaning import CUSTOMER_COLUMNS

RECORD = "customer_id bigint, customer_name string, gender string"


def _versions(spark, delivered):
    master = spark.createDataFrame([(1, "Ana", None), (2, "Ben", "Male")], RECORD)
    rows = [(f"drop/a/customers_{day}_{n}.csv", line, *row) for day, n, line, row in delivered]
    delivered = spark.createDataFrame(rows, f"file_name string, line_no bigint, {RECORD}")
    return history.master_versions(master, delivered, "customer_id", CUSTOMER_COLUMNS)


def day(n):
    return dt.date(2021, 1, n)


def test_versions_begin_where_the_record_of_a_date_differs(spark):
    delivered = [
        ("20210105", 1, 2, (1, "Ana", None)),  # the same record again
        ("20210107", 1, 2, (1, "Anna", None)),  # replaced by a later file of the same date
        ("20210107", 2, 2, (1, "Ana", None)),
        ("20210109", 1, 9, (1, "Ana", "Female")),
        ("20210109", 1, 3, (1, "Ana", "Male")),  # an earlier line
        ("20210112", 1, 2, (1, "Ana", None)),  # back to the first record
        ("20210106", 1, 2, (3, "Cy", "Other")),  # new to the master
    ]
    assert sorted(map(tuple, _versions(spark, delivered).collect()), key=lambda r: (r[0], r[3])) == [
        (1, "Ana", None, 1, None, day(9)),
        (1, "Ana", "Female", 2, day(9), day(12)),
        (1, "Ana", None, 3, day(12), None),
        (2, "Ben", "Male", 1, None, None),
        (3, "Cy", "Other", 1, day(6), None),
    ]


def test_sales_keep_the_record_of_their_date(spark):
    customers = _versions(spark, [("20210109", 1, 2, (1, "Ana", "Female")), ("20210109", 1, 3, (3, "Cy", "Other"))])
    products = spark.createDataFrame(
        [(7, "Cup", "2.00", "Acme", 1, "North", 5, 1, None, day(9)), (7, "Cup", "3.00", "Acme", 1, "North", 5, 2, day(9), None)],
        "product_id bigint, product_name string, product_price string, supplier_name string, store_id bigint, "
        "store_name string, supplier_id bigint, version int, valid_from date, valid_to date",
    ).selectExpr("* EXCEPT (product_price)", "CAST(product_price AS DECIMAL(10, 2)) AS product_price")
    rows = [(1, day(2), 7, 4, customer, 9, day(d)) for d in (8, 9, 10) for customer in (1, 3)] + [(1, day(2), 8, 4, 1, 9, day(9))]
    sales = spark.createDataFrame(
        rows, "order_id bigint, order_date date, product_id bigint, quantity_ordered int, customer_id bigint, time_id bigint, day date"
    )
    found = history.enrich_as_of(sales, products, customers, "day", keep=("day",)).collect()
    assert sorted((r.day.day, r.product_id, r.customer_id, r.gender or "", str(r.total_sales)) for r in found) == [
        (8, 7, 1, "", "8.00"), (8, 7, 3, "", "8.00"), (9, 7, 1, "Female", "12.00"), (9, 7, 3, "Other", "12.00"),
        (9, 8, 1, "Female", "None"), (10, 7, 1, "Female", "12.00"), (10, 7, 3, "Other", "12.00"),
    ]


def test_current_versions_are_the_upserted_master(spark, odd_dir, tmp_path):
    from tillstar.plans import jobs

    jobs.load_delivered_files(spark, odd_dir, str(tmp_path / "out"))
    for name, job in (("products", jobs.upsert_product_master), ("customers", jobs.upsert_customer_master)):
        want, found = job(spark, odd_dir), spark.read.parquet(str(tmp_path / "out" / name))
        assert found.count() == want.count() and found.select(*want.columns).exceptAll(want).count() == 0
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected_lines"))
    assert rejected.count() and not rejected.where("file_name IS NULL OR line_no IS NULL OR reason IS NULL").count()
