"""Adding the customers of delivered CSV files to a warehouse."""

from __future__ import annotations

import pytest

from retailbank import schemas
from retailbank.plans import customer_folder, load
from retailbank.sources import csv_lines, tables
from retailbank.sources import warehouse_store as store


@pytest.fixture
def delivery(spark, small_dir, tmp_path):
    """A warehouse of the extracts and a folder holding each delivered file, with one customer who is known."""
    root, folder = str(tmp_path / "warehouse"), tmp_path / "delivered"
    extracts = tables.customer_extracts(spark, small_dir)
    load.load_warehouse(spark, extracts, None, root, validate_rules=False, with_calendar=False).collect()
    folder.mkdir()
    for row in tables.customer_files(spark, small_dir).collect():
        (folder / row.file_name).write_bytes(row.content.encode())
    # Made-up records: a known customer, one with too long a name, and a new one delivered twice.
    names = [f.name for f in schemas.CUSTOMER_CSV.fields]
    known = extracts.first().customer_id
    people = [(known, "Known"), (70000001, "x" * 101), (70000002, '"First\nline"'), (70000002, "Later")]
    records = [",".join({"customer_id": str(i), "customer_name": n}.get(c, "") for c in names) for i, n in people]
    (folder / "customers_zz.csv").write_text("\n".join([",".join(names), *records]))
    return root, str(folder)


def test_unseen_customers_are_added_once(spark, small_dir, delivery):
    root, folder = delivery
    before = {tuple(r) for r in store.read_table(spark, root, "dim_customer").collect()}
    added = customer_folder.load_customer_folder(spark, folder, root, load_id="july").orderBy("customer_key").collect()
    first = {}
    for row in sorted(csv_lines.customer_files(tables.customer_files(spark, small_dir)).rows.collect(), key=lambda r: (r.file_name, r.line_no)):
        if all(len(row[c] or "") <= n for c, n in schemas.LENGTH_LIMITS["dim_customer"].items() if c in row):
            first.setdefault(row.customer_id, (row.file_name, row.line_no, row.customer_name))
    first[70000002] = ("customers_zz.csv", 3, "First\nline")
    assert {r.customer_id: (r.file_name, r.record_no, r.customer_name) for r in added} == {i: v for i, v in first.items() if i not in {r[1] for r in before}}
    assert [r.customer_key for r in added] == list(range(len(before) + 1, len(before) + len(added) + 1))
    assert [r.customer_id for r in added] == sorted(r.customer_id for r in added)
    after = {tuple(r) for r in store.read_table(spark, root, "dim_customer").collect()}
    assert after == before | {tuple(r)[2:] for r in added}
    bad = spark.read.parquet(f"{root}/_quarantine").where("file_name = 'customers_zz.csv'").collect()
    assert [(r.record_no, r.reason) for r in bad] == [(2, "length:customer_name")]
    assert sorted(customer_folder.load_customer_folder(spark, folder, root, load_id="july").collect()) == sorted(added)
    assert customer_folder.load_customer_folder(spark, folder, root).isEmpty()
    assert {tuple(r) for r in store.read_table(spark, root, "dim_customer").collect()} == after


def test_a_stopped_load_completes_on_restart(spark, delivery, monkeypatch):
    root, folder = delivery
    before = store.read_table(spark, root, "dim_customer").count()

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store, "commit_load", stop)
        with pytest.raises(RuntimeError):
            customer_folder.load_customer_folder(spark, folder, root, load_id="july")
    assert store.read_table(spark, root, "dim_customer").count() == before
    added = customer_folder.load_customer_folder(spark, folder, root, load_id="july")
    assert store.read_table(spark, root, "dim_customer").count() == before + added.count()
