"""Parsing of delivered CSV lines; every line here is made up for the test."""

from __future__ import annotations

from tillstar.sources.csv_files import read_customer_csv_files, read_product_csv_files, read_transaction_csv_files

PRODUCT_HEADER = "productID,productName,productPrice,supplierName,storeID,storeName,supplierID"


def lines(spark, file_name, texts):
    return spark.createDataFrame(
        [(file_name, i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no bigint, line string"
    )


def test_product_lines_bind_by_position(spark):
    texts = [
        "﻿" + PRODUCT_HEADER,
        '007,"27"" wide Monitor",$12.50,"Acme, Inc.",101,North,2001\r',
        "",
        '8,Lamp,\\N,,102,"South",2002',
        "9,Too,Few,Fields,103,East",
        "10,Too,Many,Fields,104,East,2003,extra",
        "x11,Bad Id,1.00,S,105,West,2004",
        '12,"unterminated,1.00,S,105,West,2004',
        '13,"",1.00,S,105,West,2004',
    ]
    parsed = read_product_csv_files(lines(spark, "drop/site001/products_20190101_001.csv", texts))
    valid = sorted(tuple(r) for r in parsed.valid.collect())
    assert valid == [
        ("drop/site001/products_20190101_001.csv", 2, 7, '27" wide Monitor', "$12.50", "Acme, Inc.", 101, "North", 2001),
        ("drop/site001/products_20190101_001.csv", 4, 8, "Lamp", None, None, 102, "South", 2002),
        ("drop/site001/products_20190101_001.csv", 9, 13, "", "1.00", "S", 105, "West", 2004),
    ]
    reasons = sorted((r.line_no, r.reason) for r in parsed.quarantine.collect())
    assert reasons == [(5, "wrong_field_count"), (6, "wrong_field_count"), (7, "invalid_id"), (8, "malformed_quotes")]


def test_only_matching_files_are_read(spark):
    texts = ["customer_id,customer_name,gender", '1,"O\'Neil, Ann",F', "2,Bo,\\N"]
    df = lines(spark, "drop/site002/customers_20190102_001.csv", texts).unionByName(
        lines(spark, "drop/site002/products_20190102_001.csv", [PRODUCT_HEADER, "1,A,1.00,S,1,N,1"])
    )
    rows = sorted(tuple(r)[2:] for r in read_customer_csv_files(df).valid.collect())
    assert rows == [(1, "O'Neil, Ann", "F"), (2, "Bo", None)]


def test_transaction_lines_split_on_every_comma(spark):
    texts = [
        "Order ID,Order Date,ProductID,Quantity Ordered,customer_id,time_id",
        "1,2019-01-05,07,3,5,20190105",
        "2,2019-01-05,7,3,5,20190105,extra",
        "3,2019-01-05,7,3,5",
        "4,01/05/2019,7,3,5,20190105",
        "5,2019-01-05,7,2.5,5,20190105",
        '6,2019-01-05,"7",3,5,20190105',
        "7,,7,3,5,20190105",
    ]
    parsed = read_transaction_csv_files(lines(spark, "drop/site003/transactions_20190105_001.csv", texts))
    kept = sorted((r.line_no, r.order_id, r.product_id, r.quantity_ordered, r.order_date is None) for r in parsed.valid.collect())
    assert kept == [(2, 1, 7, 3, False), (3, 2, 7, 3, False), (8, 7, 7, 3, True)]
    reasons = sorted((r.line_no, r.reason) for r in parsed.quarantine.collect())
    assert reasons == [(4, "short_line"), (5, "invalid_order_date"), (6, "invalid_quantity"), (7, "invalid_id")]


def test_master_files_read_from_storage(spark, tmp_path):
    from tillstar.sources.csv_files import read_master_csv

    folder = tmp_path / "products"
    folder.mkdir()
    # Made-up delivery with a byte-order mark, CRLF line ends and odd rows.
    (folder / "products_20190101_001.csv").write_bytes(
        (
            "﻿" + PRODUCT_HEADER + "\r\n"
            '007,"27"" wide Monitor",$12.50,"Acme, Inc.",101,North,2001\r\n'
            "8,Lamp,\\N,Bolt,102,South,2002\r\n"
            "9,Too,Few,Fields,103,East\r\n"
            "x10,Bad Id,1.00,S,105,West,2004\r\n"
        ).encode("utf-8")
    )
    parsed = read_master_csv(spark, str(folder), "products")
    valid = sorted(tuple(r)[2:] for r in parsed.valid.collect())
    assert valid == [
        (7, '27" wide Monitor', "$12.50", "Acme, Inc.", 101, "North", 2001),
        (8, "Lamp", None, "Bolt", 102, "South", 2002),
    ]
    assert sorted(r.reason for r in parsed.quarantine.collect()) == ["invalid_id", "wrong_field_count"]


def test_transaction_files_read_from_storage(spark, tmp_path):
    from tillstar.sources.csv_files import TRANSACTION_HEADER, read_transaction_csv

    folder = tmp_path / "transactions"
    folder.mkdir()
    # Made-up transaction delivery.
    (folder / "transactions_20190105_001.csv").write_text(
        TRANSACTION_HEADER + "\r\n" + "1,2019-01-05,07,3,5,20190105\r\n" + "\r\n" + "2,2019-01-05,7,3,5\r\n"
        + "3,2019-01-05,7,ten,5,20190105,extra\r\n"
    )
    parsed = read_transaction_csv(spark, str(folder))
    assert [(r.order_id, r.product_id, r.quantity_ordered) for r in parsed.valid.collect()] == [(1, 7, 3)]
    assert sorted(r.reason for r in parsed.quarantine.collect()) == ["invalid_quantity", "short_line"]


def test_long_quoted_field_and_double_carriage_return(spark):
    """Text made up for the test: a field of 100,000 characters, and a line that ends in two carriage returns."""
    name = 'x""' * 33_334
    texts = [PRODUCT_HEADER, f'7,"{name}",$1.00,Acme,101,Store,2001', "8,Cup,$1.00,Acme,101,Store,2001\r\r"]
    parsed = read_product_csv_files(lines(spark, "drop/site001/products_20190105_001.csv", texts))
    assert [len(r.product_name) for r in parsed.valid.collect()] == [66_668]
    assert parsed.quarantine.count() == 1


def test_first_line_of_a_file_is_skipped_whatever_its_text(spark, tmp_path):
    from tillstar.sources.csv_files import read_master_csv

    (tmp_path / "customers.csv").write_text("id,name,sex\n1,Ann,Female\n")
    assert [r.customer_id for r in read_master_csv(spark, str(tmp_path), "customers").valid.collect()] == [1]
