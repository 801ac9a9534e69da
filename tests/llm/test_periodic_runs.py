"""Periodic runs against a search over all lags, and the texts left without repeats."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from retailbank.llm.periodic_runs import find_runs, periodic_runs, run_digests


def _plain_runs(words, least=6, times=4):
    found = []
    for lag in range(1, len(words) // times + 1):
        same = [i >= lag and words[i] == words[i - lag] for i in range(len(words))] + [False]
        at = lag
        while at < len(words):
            end = same.index(False, at)
            start, length = at - lag, end - at + lag
            repeats_sooner = any(words[start + p : start + length] == words[start : start + length - p] for p in range(1, lag))
            if end > at and length >= max(least, times * lag) and not repeats_sooner:
                found.append((start, length, lag))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repetitive(letters, size):
    words = []
    while len(words) < size:
        words += random.choices(letters, k=random.randint(1, 7)) * random.randint(1, 6)
    return words


def test_runs_equal_a_search_over_all_lags():
    random.seed(2)
    for _ in range(400):
        texts = [_repetitive("abc"[: random.randint(1, 3)], random.randint(0, 70)) for _ in range(3)]
        first = np.cumsum([0] + [len(t) for t in texts])
        want = [(start + int(at), length, period) for at, t in zip(first, texts) for start, length, period in _plain_runs(t)]
        numbers = np.array([ord(w) for t in texts for w in t], np.int32)
        found = find_runs(numbers, np.repeat(np.arange(3), [len(t) for t in texts]))
        assert [tuple(run) for run in found.tolist()] == want
    with pytest.raises(ValueError):
        find_runs(numbers, np.zeros(len(numbers), np.int64), times=2)


def test_documents_lose_repeats(spark):
    random.seed(3)
    gaps = [" ", "\n", "\t\r ", "\x0b\x0c"]
    texts = {i: "".join(random.choice(gaps) * (i % 2) + w + random.choice(gaps) for w in _repetitive(["né", "a", "A", " "], i)) for i in range(40)}
    texts |= {100: None, 101: "", 102: " \n", 103: "x " * 200_000, 104: "y" * 300_000}
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()] + [(None, "b " * 9, 1)], "doc_id long, text string, runs int")
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    assert found.keys() == digests.keys() == texts.keys() | {None}
    assert found[None].collapsed == "b" and found[103].collapsed == "x" and found[104].collapsed == texts[104]
    for doc in [*range(40), 100, 101, 102]:
        words = re.findall(r"[^ \t-\r]+", texts[doc] or "")
        runs = _plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        left = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert [tuple(r) for r in found[doc].runs] == runs and found[doc].collapsed == left
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        row = digests[doc]
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), start, length, period)
        assert row.exponent_milli == (1000 * length // period if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(left.encode()).hexdigest()


def test_an_empty_table(spark):
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
