"""Records of CSV folders, with files divided at many places, against whole-file parsing."""

from __future__ import annotations

import csv
import io
import random

import pytest

from retailbank import schemas
from retailbank.sources import csv_files, csv_lines, csv_records, tables


@pytest.fixture
def cut_small(spark):
    """A function that makes Spark read files in parts of at most so many bytes."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]

    def cut(size):
        for name in names:
            spark.conf.set(name, str(size))

    yield cut
    for name in names:
        spark.conf.unset(name)


def _write(folder, files):
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def test_files_cut_at_any_byte_give_the_same_records(spark, tmp_path, cut_small):
    # Made-up cells with every mix of quotes and line breaks.
    draw = random.Random(6)
    cells = ["a", "", '"b\nc"', '"d,""\r\ne"', '""', '"\n\n"', 'f"g', '"h"i', " ", '"""\n"""', "né"]
    files = {f"f{i}.csv": "".join(",".join(draw.choices(cells, k=3)) + draw.choice(["\n", "\r\n"]) for _ in range(12)) for i in range(6)}
    files |= {"open.csv": 'x,y\n1,"a\nb"\n2,"never\n3,c\n4,d\n', "blank.csv": "\n \t\r\n\n", "end.csv": 'x\n"y\nz"', "return.csv": 'x\r"1\r2"\r3\r'}
    folder = _write(tmp_path / "in", files)
    whole = spark.createDataFrame(list(files.items()), "name string, content string")
    want = {}
    for name, records in whole.select("name", csv_lines.split_records("content")).collect():
        want |= {(name, i): record for i, record in enumerate(records)}
    want["open.csv", 2] = '2,"never'  # the rest of the file belongs to it, but is not kept
    for size in (1 << 20, 40, 7, 3):
        cut_small(size)
        got = {(r.file_name, r.record_no): r.record for r in csv_records.read_records(spark, folder).collect()}
        assert got == want, size


def test_cut_files_read_like_a_plain_csv_reader(spark, small_dir, tmp_path, cut_small):
    files = {r.file_name: r.content for r in tables.customer_files(spark, small_dir).collect()}
    folder = _write(tmp_path / "in", files)
    cut_small(700)
    parsed = csv_files.read_customers_csv(spark, folder)
    whole = csv_lines.customer_files(tables.customer_files(spark, small_dir))
    assert sorted(map(str, parsed.rows.collect())) == sorted(map(str, whole.rows.collect()))
    assert sorted((r.file_name, r.line_no, r.reason) for r in parsed.quarantine.collect()) == sorted((r.file_name, r.line_no, r.reason) for r in whole.quarantine.collect())
    for name, content in files.items():
        rows = [r for r in csv.reader(io.StringIO(content, newline="")) if "".join(r).strip(" \t")]
        names = [c.lower() for c in rows[0]]
        plain = {i: dict(zip(names, r)) for i, r in enumerate(rows) if i and len(r) == len(names)}
        for row in parsed.rows.where(parsed.rows.file_name == name).collect():
            assert plain[row.line_no]["customer_id"] == str(row.customer_id)
            assert row.customer_name is None or plain[row.line_no]["customer_name"] == row.customer_name


def test_an_export_reads_back(spark, small_dir, tmp_path):
    extracts = tables.customer_extracts(spark, small_dir).drop("extract_date")
    path = str(tmp_path / "export")
    csv_files.write_csv(extracts, path)
    rows = csv_files.read_customers_csv(spark, path).rows.select(*schemas.CUSTOMER_CSV.fieldNames())
    empty_like = extracts.na.replace({token: None for token in csv_lines.NULL_TOKENS if token}).select(*rows.columns)
    assert sorted(map(str, rows.collect())) == sorted(map(str, empty_like.collect()))
