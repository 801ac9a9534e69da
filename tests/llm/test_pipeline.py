"""The stages from raw documents to packed sequences, each on its own and all together."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up tables: plain and shouted documents, repeated lines, near copies, leaked passages, nulls."""
    draw = random.Random(8)
    prose = lambda n: " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n))
    texts = {i: prose(60) for i in range(300)}
    good = {i: int(draw.random() < 0.6) for i in texts}
    texts |= {i: " ".join(w.upper() + "!!" for w in texts[i].split()) for i in texts if not good[i]}
    clean = [i for i in texts if good[i]]
    line, passage = "a line that two documents hold", prose(30)
    for i in clean[:2]:
        texts[i] += "\n" + line
    texts[clean[4]] = texts[clean[3]] + " more"
    texts[clean[5]] += " " + passage
    rows = [(i, text, None, "s", len(text)) for i, text in texts.items()]
    rows += [(1000, None, None, None, None), (1001, "", "en", "s", 0), (None, prose(50) + " " + passage, None, None, 1), (None, prose(50), None, None, 1)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, _SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, label, 0) for i, label in good.items()] + [(None, 1, None), (1001, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None), (None, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, spark.read.parquet(f"{folder}/documents.parquet"), clean, good


def _rows(docs):
    return sorted(((r.doc_id, r.text, r.lang, r.source, r.n_chars) for r in docs.collect()), key=str)


def test_poor_documents_are_rejected(spark, corpus):
    folder, docs, clean, good = corpus
    kept = corpus_pipeline.keep_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert len(ids & set(clean)) > 0.97 * len(clean) and len(ids & {i for i in good if not good[i]}) < 5


def test_repeated_lines_leave_later_documents(spark, corpus):
    folder, docs, clean, _ = corpus
    before, after = ({r[0]: r for r in _rows(d) if r[0] is not None} for d in (docs, corpus_pipeline.drop_repeated_lines(spark, docs, folder)))
    assert before.keys() == after.keys() and after[clean[0]] == before[clean[0]]
    changed = after[clean[1]]
    assert changed[1] == before[clean[1]][1].split("\n")[0] and changed[4] == len(changed[1])


def test_one_of_several_near_copies_stays(spark, corpus):
    folder, docs, clean, _ = corpus
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert _rows(kept) == [r for r in _rows(docs) if r[0] != clean[4]]


def test_documents_with_benchmark_passages_go(spark, corpus):
    folder, docs, clean, _ = corpus
    rows, kept = _rows(docs), _rows(corpus_pipeline.drop_benchmark(spark, docs, folder))
    gone = [r for r in rows if r not in kept]
    assert [r[0] for r in gone] == [clean[5], None] and len(kept) == len(rows) - 2


def test_every_stage_takes_an_empty_table(spark, corpus):
    folder, docs, *_ = corpus
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).isEmpty(), name


def test_the_whole_pipeline_packs_what_is_left(spark, corpus):
    folder, _, clean, good = corpus
    packed = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in packed}
    assert {clean[4], clean[5]}.isdisjoint(ids) and len(ids & set(clean)) > 0.95 * len(clean)
    assert all(0 < r.length <= 2048 and r.offset + r.length <= 2048 for r in packed)
