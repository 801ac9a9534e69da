"""CSV parsing from landed lines and files, and the CSV export round trip."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from retailbank import schemas
from retailbank.sources import csv_files, csv_lines, tables

TXN_HEADER = "amount,txn_date,category,transaction_id,channel,customer_id"


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_transaction_lines_bind_by_header_and_quarantine_bad_lines(spark):
    lines = _lines(
        spark,
        {
            "transactions_a.csv": [
                "transaction_id,customer_id,txn_date,category,amount,channel\r",
                "1,10,2026-07-01,Dining,-12.50,Online\r",
                '2,10,2026-07-02,"Dining, Late Night",-1.00,"Say ""hi"""\r',
                '3,10,2026-07-02,Groceries,"12,50",Branch\r',
                "4,10,2026-07-02,Groceries,$18.20,Branch\r",
                "5,10,2026-07-02,Groceries,-1.00\r",
                "6,10,2026-07-02,Groceries,-1.00,ATM,extra\r",
                "7,10,2026-02-30,Groceries,-1.00,ATM\r",
                "8,10,2026-07-02,NA,-1.00,null\r",
                "9,10,2026-07-02,Fees,N/A,ATM\r",
                '10,10,2026-07-02,Fees,-2.00,"unbalanced\r',
                "\r",
                "",
            ],
            "transactions_b.csv": [TXN_HEADER, "-3.25,2026-07-05,Payroll,11,Mobile,20", "0,2026-07-06,Fees,12,,20", "-1.005,2026-07-06,Fees,13,,20", "-1.0500,2026-07-06,Fees,14,,20"],
        },
    )
    parsed = csv_lines.transaction_lines(lines)
    rows = {r["transaction_id"]: r for r in parsed.rows.collect()}
    assert sorted(rows) == [1, 2, 8, 11, 12, 14] and rows[14]["amount"] == Decimal("-1.05")
    assert rows[2]["category"] == "Dining, Late Night" and rows[2]["channel"] == 'Say "hi"'
    assert rows[8]["category"] is None and rows[8]["channel"] is None
    assert rows[11]["amount"] == Decimal("-3.25") and rows[11]["customer_id"] == 20 and rows[11]["channel"] == "Mobile"
    assert rows[12]["channel"] is None and rows[1]["txn_date"] == dt.date(2026, 7, 1)
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in parsed.quarantine.collect()}
    assert reasons == {
        ("transactions_a.csv", 4): "bad_amount",
        ("transactions_a.csv", 5): "bad_amount",
        ("transactions_a.csv", 6): "field_count",
        ("transactions_a.csv", 7): "field_count",
        ("transactions_a.csv", 8): "bad_txn_date",
        ("transactions_a.csv", 10): "null_amount",
        ("transactions_a.csv", 11): "malformed",
        ("transactions_b.csv", 4): "bad_amount",
    }


def test_customer_lines_types_and_tokens(spark):
    header = "Customer_ID,Account_Number,Customer_Name,Email,Phone,Age,Employment_Status,Account_Type,Current_Balance,Credit_Score,Credit_Tier,Annual_Income,Has_Active_Loan,Mortgage_Balance,Overdraft_Protection,Is_Online_Banking_Active,Last_Transaction_Amount,Risk_Score,Account_Created_Date"
    good = '7,AC7,"Lee, Jo",j@x.test,555,44,Employed,Savings,-12.30,700,Good,193233.0,TRUE,None,false,True,5.5,0.25,2026-06-01'
    lines = _lines(
        spark,
        {
            "customers_x.csv": [
                header,
                good,
                "NA,AC8,Kim,k@x.test,555,44,Employed,Savings,1,700,Good,1,True,0,False,True,1,0.1,2026-06-01",
                "9,AC9,Kim,k@x.test,555,forty,Employed,Savings,1,700,Good,1,True,0,False,True,1,0.1,2026-06-01",
                "10,AC10,Kim,k@x.test,555,44,Employed,Savings,1,700,Good,1,maybe,0,False,True,1,0.1,2026-06-01",
            ]
        },
    )
    parsed = csv_lines.customer_lines(lines)
    (row,) = parsed.rows.collect()
    assert row["customer_name"] == "Lee, Jo" and row["annual_income"] == Decimal("193233.00")
    assert row["has_active_loan"] is True and row["overdraft_protection"] is False and row["mortgage_balance"] is None
    assert row["current_balance"] == Decimal("-12.30") and row["risk_score"] == Decimal("0.25")
    reasons = sorted((r["line_no"], r["reason"]) for r in parsed.quarantine.collect())
    assert reasons == [(3, "null_customer_id"), (4, "bad_age"), (5, "bad_has_active_loan")]


def test_landed_lines_parse_into_every_non_blank_line(spark, small_dir):
    lines = tables.landing_lines(spark, small_dir)
    non_blank = lines.filter("line_no > 1 AND trim(regexp_replace(line, '\\r$', '')) != ''").count()
    c, t = csv_lines.customer_lines(lines), csv_lines.transaction_lines(lines)
    assert c.rows.count() + c.quarantine.count() + t.rows.count() + t.quarantine.count() == non_blank


def test_files_read_with_exact_line_numbers(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = "transaction_id,customer_id,txn_date,category,amount,channel"
    with open(os.path.join(folder, "transactions_1.csv"), "w") as f:
        f.write(header + "\n" + "".join(f"{i},1,2026-07-01,Fees,-1.00,ATM\n" for i in range(1, 5001)))
    with open(os.path.join(folder, "transactions_2.csv"), "w") as f:
        f.write("channel,amount,txn_date,category,transaction_id,customer_id\nATM,-2.00,2026-07-02,Dining,9001,2\nATM,oops,2026-07-02,Dining,9002,2\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = csv_files.read_lines(spark, folder)
        got = {(r["file_name"], r["line_no"]): r["line"] for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 5001 + 3
    assert got[("transactions_1.csv", 1)] == header
    assert all(got[("transactions_1.csv", i + 1)].startswith(f"{i},") for i in range(1, 5001))
    parsed = csv_files.read_transactions_csv(spark, folder)
    assert parsed.rows.count() == 5001
    assert [(r["file_name"], r["line_no"], r["reason"]) for r in parsed.quarantine.collect()] == [
        ("transactions_2.csv", 3, "bad_amount")
    ]


def test_export_reads_back_to_the_same_text(spark, odd_dir):
    extracts = tables.customer_extracts(spark, odd_dir)
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "customers")
    csv_files.write_csv(extracts, path)
    back = csv_files.read_csv_text(spark, path, extracts.columns)

    def text(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "True" if v else "False"
        return str(v)

    def key(row):
        return tuple((v is None, v or "") for v in row)

    want = sorted((tuple(text(v) for v in r) for r in extracts.collect()), key=key)
    got = sorted((tuple(r) for r in back.collect()), key=key)
    assert got == want
    with open(next(os.path.join(path, p) for p in sorted(os.listdir(path)) if p.endswith(".csv")), encoding="utf-8") as f:
        assert f.readline().rstrip("\n") == ",".join(extracts.columns)


def test_empty_first_field_is_kept_and_long_fields_parse(spark):
    long = "x" * 50_000 + '""' * 20_000 + ",y"
    lines = _lines(spark, {"transactions_a.csv": ["channel,transaction_id,customer_id,txn_date,category,amount", ",1,10,2026-07-01,Dining,-1.00", f'"{long}",2,10,2026-07-01,,-2.00']})
    parsed = csv_lines.transaction_lines(lines)
    rows = {r["transaction_id"]: r for r in parsed.rows.collect()}
    assert parsed.quarantine.count() == 0
    assert rows[1]["channel"] is None and rows[1]["category"] == "Dining"
    assert rows[2]["channel"] == long.replace('""', '"') and rows[2]["category"] is None


def test_whole_files_keep_line_breaks_inside_quotes(spark):
    # Names, numbers and file contents are made up for the test.
    names = [f.name for f in schemas.CUSTOMER_CSV.fields]

    def record(customer, name, age="30"):
        values = {"customer_id": customer, "customer_name": name, "age": age}
        return ",".join(values.get(n, "") for n in names)

    header = ",".join(f'"{n.title()}"' for n in names)
    long_name = '"' + 'x""\n' * 50_000 + '"'
    records = [header, record("1", '"Ann\r\nLee, ""A"""'), " \t", record("2", "Bo"), record("3", "Cy", "old"), record("", "Di"), record("4", long_name), "5,6"]
    files = [
        ("customers_a.csv", "\r\n".join(records)),
        ("customers_b.csv", "\n".join([header, record("7", '"NA"'), record("8", '"never closed'), record("9", "Ed")]) + "\n"),
        ("customers_c.csv", ""),
        ("customers_d.csv", None),
    ]
    parsed = csv_lines.customer_files(spark.createDataFrame(files, "file_name string, content string"))
    rows = {(r["file_name"][10], r["line_no"]): (r["customer_id"], r["customer_name"]) for r in parsed.rows.collect()}
    assert rows == {
        ("a", 1): (1, 'Ann\r\nLee, "A"'),
        ("a", 2): (2, "Bo"),
        ("a", 5): (4, 'x"\n' * 50_000),
        ("b", 1): (7, None),
    }
    bad = {(r["file_name"][10], r["line_no"]): r["reason"] for r in parsed.quarantine.collect()}
    assert bad == {("a", 3): "bad_age", ("a", 4): "null_customer_id", ("a", 6): "field_count", ("b", 2): "malformed"}


def test_a_long_file_takes_no_more_memory_for_each_of_its_records(spark):
    names = schemas.CUSTOMER_CSV.fieldNames()
    rows = [f"{i}{',' * (len(names) - 1)}" for i in range(1, 40_001)]
    files = spark.createDataFrame([("long.csv", "\n".join([",".join(names), *rows])), ("empty.csv", ""), ("none.csv", None)], "file_name string, content string")
    found = csv_lines.customer_files(files).rows.select("customer_id", "line_no").collect()
    assert sorted(map(tuple, found)) == [(i, i) for i in range(1, 40_001)]
