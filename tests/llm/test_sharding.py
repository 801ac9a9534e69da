"""Shards of interleaved sources: sizes, mixture, repeatability and the written files."""

from __future__ import annotations

from collections import Counter

import pytest

from retailbank.llm.sharding import interleaved, write_shards


@pytest.fixture(scope="module")
def placed(spark):
    # One source holds most rows, some rows have none, ids repeat, and a column is named like one of the result's.
    rows = [(i % 900, "big" if i % 4 else None if i % 8 else f"small{i % 5}", f"text {i}", "old") for i in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, shard string")
    return docs, interleaved(docs, shards=7, seed=3)


def test_shards_are_even_and_hold_every_row_once(placed):
    docs, result = placed
    rows = result.collect()
    assert result.columns == ["doc_id", "source", "text", "shard", "slot"]
    assert sorted(r.text for r in rows) == sorted(r.text for r in docs.collect())
    slots = {shard: sorted(r.slot for r in rows if r.shard == shard) for shard in range(7)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert {len(found) for found in slots.values()} == {143, 144}


def test_every_shard_matches_the_mixture(placed):
    docs, result = placed
    whole = Counter(r.source for r in docs.collect())
    found = Counter((r.source, r.shard) for r in result.collect())
    for source, rows in whole.items():
        # Ranks round by half a row at both ends of a shard, for the source itself and for its share of all sources.
        assert all(abs(found[source, shard] - rows / 7) <= 1 + len(whole) * rows / 1003 for shard in range(7)), source


def test_a_repeated_run_gives_the_same_shards_and_another_seed_others(placed):
    docs, result = placed
    places = {r.text: (r.shard, r.slot) for r in result.collect()}
    assert {r.text: (r.shard, r.slot) for r in interleaved(docs.repartition(5), shards=7, seed=3).collect()} == places
    assert {r.text: (r.shard, r.slot) for r in interleaved(docs, shards=7, seed=4).collect()} != places


def test_written_shards_keep_their_order(spark, placed, tmp_path):
    _, result = placed
    write_shards(result, str(tmp_path / "shards"))
    for shard in (0, 6):
        rows = spark.read.parquet(str(tmp_path / "shards" / f"shard={shard}")).collect()
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
        assert {(r.text, shard, r.slot) for r in rows} == {(r.text, r.shard, r.slot) for r in result.collect() if r.shard == shard}


def test_an_empty_table_and_fewer_rows_than_shards(spark):
    schema = "doc_id long, source string"
    assert interleaved(spark.createDataFrame([], schema)).count() == 0
    rows = interleaved(spark.createDataFrame([(1, None), (None, "a"), (None, "a")], schema)).collect()
    assert len({r.shard for r in rows}) == 3 and {r.slot for r in rows} == {0}
