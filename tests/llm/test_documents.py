"""Document operators against plain versions over small made-up texts, odd rows included."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from retailbank.llm import decontaminate, jaccard, line_dedup, packing, passages, secret_scan

SPACE = " \t\n\v\f\r"


def _low(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: copies, near copies, shared passages and lines, nulls, empty and long texts."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7)))
    prose = lambda n: " ".join(word() + ("\n" if draw.random() < 0.1 else "") for _ in range(n))
    shared, line = prose(40), "A line that many Documents share"
    found: dict[int, str | None] = {0: None, 3: "", 4: "   \n\t", 5: "one two", 6: "One  TWO", 7: "aaaa" * 60, 8: "aaaa" * 50, 9: prose(9000)}
    for i in range(20, 60):
        found[i] = prose(draw.randint(1, 120)) + (shared if i % 3 == 0 else "") + (f"\n {line.upper() if i % 2 else line}\t\n" if i % 4 == 0 else "")
    base = prose(80).split(" ")
    for i in range(60, 75):
        copy = list(base)
        for _ in range(i % 4):
            copy[draw.randrange(len(copy))] = word()
        found[i] = " ".join(copy)
    found[80], found[81] = found[21], found[30]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "x", 1, [1, None]) for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, start int, spans array<int>").repartition(3)


def test_repeated_lines_stay_in_the_first_document(docs, texts):
    keys = lambda text: [_low(line).strip(SPACE) for line in (text or "").split("\n")]
    owners = defaultdict(set)
    for i, text in texts.items():
        for key in keys(text):
            owners[key].add(i)
    rows = line_dedup.dedup_lines(docs, batches=4).collect()
    assert len(rows) == len(texts) and rows[0]["key"] == "x"
    for row in rows:
        text = texts[row["doc_id"]] or ""
        kept = [line for line, key in zip(text.split("\n"), keys(text)) if len(key) < 10 or len(owners[key]) < 2 or min(owners[key]) == row["doc_id"]]
        assert (row["text"], row["n_lines"], row["n_dropped"]) == ("\n".join(kept), text.count("\n") + 1, text.count("\n") + 1 - len(kept))
    assert sum(row["n_dropped"] for row in rows)


def test_runs_of_line_keys_are_merged_unasked(docs, monkeypatch):
    made = []

    class Watched(line_dedup.LineRuns):
        def __init__(self):
            super().__init__()
            made.append(self)

    monkeypatch.setattr(line_dedup, "LineRuns", Watched)
    line_dedup.repeated_lines(docs)
    assert [len(level) for level in made[0].levels] == [0, 1]


def test_near_duplicate_groups_match_all_pairs(docs, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", _low(text))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, top = {i: shingles(text) for i, text in texts.items()}, {i: i for i in texts}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    top[a] = top[b] = min(top[a], top[b])
        if all(top[top[i]] == top[i] for i in top):
            break
    got = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in jaccard.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), top[i]) for i in sets}
    assert len(set(top.values())) < len(top)


def test_repeated_passages_match_every_window(docs, texts):
    raw, first = {i: (text or "").encode() for i, text in texts.items()}, {}
    for i in sorted(raw):
        for at in range(len(raw[i]) - 49):
            first.setdefault(raw[i][at : at + 50], i)
    for row in passages.remove_repeats(docs).collect():
        own = raw[row["doc_id"]]
        gone = np.zeros(len(own) + 1, bool)
        for at in range(len(own) - 49):
            if first[own[at : at + 50]] < row["doc_id"]:
                gone[at : at + 50] = True
        assert bytes(row["kept"]) == bytes(b for b, g in zip(own, gone) if not g)
        assert (row["n_removed"], row["n_spans"]) == (gone.sum(), (gone[1:] < gone[:-1]).sum())


def test_benchmark_matches_are_exact_or_near(spark, docs, texts):
    words = re.findall(r"[^\W_]+", texts[9])
    moved = words[100:105] + ["zz"] + words[105:112]
    items = [(1, " ".join(words[50:70])), (2, " ".join(moved)), (3, None), (4, "..."), (10, "TWO"), (10, "TWO"), (None, " ".join(words[60:75]))]
    found = {row["doc_id"]: row for row in decontaminate.find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"), slack=1).collect()}
    assert len(found) == len(texts) and found[0]["n_words"] == 0
    assert (found[9]["n_hit"], found[9]["items"], found[9]["near_items"]) == (25, ["1"], ["1"])
    assert found[5]["items"] == found[6]["items"] == ["10"] and found[5]["n_hit"] == 1
    near = decontaminate.find_benchmark(docs, spark.createDataFrame([(5, " ".join(words[:5] + words[6:11]))], "item_id long, text string"), slack=1)
    assert near.where("doc_id = 9").first()["near_items"] == ["5"] and near.where("n_hit > 0").isEmpty()


def test_packing_keeps_every_token_and_wastes_little(docs, texts):
    import tokenizers

    known = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: [*known.encode(text or "", add_special_tokens=False).ids, 0] for i, text in texts.items()}
    sequences = packing.packed_sequences(docs).collect()
    packed = [np.frombuffer(row["ids"], "<u4").tolist() for row in sequences]
    total = sum(map(len, ids.values()))
    assert max(map(len, packed)) <= 2048 and sorted(sum(packed, [])) == sorted(sum(ids.values(), []))
    assert len(packed) <= -(-total // 2048) + 1
    pieces = defaultdict(list)
    for row in packing.pack_documents(docs).orderBy("piece").collect():
        assert row["start"] == sum(pieces[row["doc_id"]]) and (row["piece"] == 0 or row["length"] == 2048)
        pieces[row["doc_id"]].append(row["length"])
    assert {i: sum(x) for i, x in pieces.items()} == {i: len(x) for i, x in ids.items()}


def test_special_tokens_and_long_white_space_keep_their_ids(spark):
    import tokenizers

    known = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["one <|endoftext|> two<|endoftext|>", " " * 1_000_000 + "x", "a" + "\n\t" * 400_000, "!" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.tokenised(docs, capacity=1 << 21).collect()
    assert {row["doc_id"]: np.frombuffer(row["ids"], "<u4").tolist() for row in rows} == {i: [*known.encode(text, add_special_tokens=False).ids, 0] for i, text in enumerate(texts)}


def test_large_lengths_are_rounded_up_and_little_is_wasted():
    draw = np.random.default_rng(4)
    for lengths in (draw.integers(1, 2049, 20_000), draw.integers(300, 900, 20_000), draw.geometric(0.004, 20_000).clip(1, 2048)):
        counts = np.bincount(lengths, minlength=2049)
        least = max(-(-int(lengths.sum()) // 2048), int((lengths > 1024).sum()))
        assert len(packing.size_groups(counts, 1025, packing.GROUPS)) <= packing.GROUPS
        assert packing.best_plan(counts)[0] <= 1.02 * least


def test_secrets_are_scanned_once_and_found_on_every_path(spark):
    # made-up credentials
    rows = [(1, "token=abc secret: 'hunter2hunter2'"), (2, "token=abc secret: 'hunter2hunter2'"), (3, None), (4, "AKIA" + "Z9" * 8 + " " + "0f" * 12), (None, "password=letmein1")]
    versions = spark.createDataFrame(rows, "path long, text string")
    ledger = secret_scan.scan_unseen(versions)
    assert ledger.count() == 4
    found = {row["path"]: row["spans"] for row in secret_scan.secrets_by_path(versions, ledger).collect()}
    assert found == {1: "assign:10:33", 2: "assign:10:33", 3: "", 4: "access:0:20,hex:21:45", None: "assign:0:17"}
    later = versions.unionByName(spark.createDataFrame([(9, "new")], versions.schema))
    assert secret_scan.scan_unseen(later, ledger).count() == 1
    assert secret_scan.scan_unseen(later, ledger, rule_version=2).count() == 5


def test_a_kept_ledger_spares_later_runs_the_known_texts(spark, tmp_path):
    # made-up credentials
    texts, ledger = ["password=letmein1", "token: abcdef123", "plain"], str(tmp_path / "ledger")
    for day, (known, rows) in enumerate([(2, texts[:2]), (3, texts[1:]), (3, texts)]):
        folder = str(tmp_path / f"day{day}")
        spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
        found = secret_scan.document_secrets(spark, folder, ledger).collect()
        assert sorted(found) == sorted(secret_scan.document_secrets(spark, folder).collect()) and len(found) == len(rows)
        assert spark.read.parquet(ledger).count() == known


def test_empty_tables_give_empty_results(docs):
    none = docs.where("doc_id < 0")
    for result in (line_dedup.dedup_lines(none), jaccard.near_duplicates(none), passages.remove_repeats(none), packing.pack_documents(none), secret_scan.scan_unseen(none.withColumnRenamed("doc_id", "path"))):
        assert result.isEmpty()
