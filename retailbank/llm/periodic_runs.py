"""Stretches of a text in which a few words repeat over and over.

A run has a period: words that far apart are identical.  Each word's earlier
occurrence at some lag lengthens the match at that lag; when a match ends and is
long enough, it is a run.  Frequent words would give a match at very many lags,
so a word counts only together with those after it: for runs with a period of
more than half of ``span`` words and up to ``span``, an occurrence is one of
``span`` words, and in such a run the nearest earlier one lies exactly a period
back.  With spans of 1, 2, 4, ... words every run is found once, at one lag for
each word and span.  A longer span is looked up only where a shorter one
already repeats in its text, which most words fail at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailbank.llm.blocks import NOT_SPACE, text_blocks, word_bounds


def find_runs(words: np.ndarray, texts: np.ndarray, least: int = 6, times: int = 4) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and then period.

    ``words`` numbers the words of several texts, equal words alike, and
    ``texts`` holds the text of each; no run crosses texts.  A run is as long as
    possible, at least ``least`` words and ``times`` its smallest period.
    """
    if times < 3:
        raise ValueError("runs of fewer than three periods are not found")
    found = [np.zeros((0, 3), np.int64)]
    places, names, span = np.arange(len(words)), words.astype(np.int64), 1
    longest = int(np.bincount(texts).max()) if len(texts) else 0
    while len(places) and longest > times * (span // 2):
        order = np.argsort(names, kind="stable")
        at, sorted_names = places[order], names[order]
        new = np.append(True, sorted_names[1:] != sorted_names[:-1])
        repeats = ~new[1:] & (texts[at[1:]] == texts[at[:-1]])
        lags = np.zeros(len(words), np.int64)
        lags[at[1:][repeats]] = (at[1:] - at[:-1])[repeats]

        lags[(lags <= span // 2) | (lags > span)] = 0
        edges = np.flatnonzero(lags[1:] != lags[:-1]) + 1
        first, last = np.append(0, edges), np.append(edges, len(lags))
        lag = lags[first]
        length = last - first + span - 1 + lag
        whole = (lag > 0) & (length >= np.maximum(least, times * lag))
        found.append(np.stack([first - lag, length, lag], axis=1)[whole])

        kept = np.append(False, repeats) | np.append(repeats, False)
        ranks = np.full(len(words) + span, -1, np.int64)
        ranks[at[kept]] = np.cumsum(new)[kept]
        places = np.flatnonzero((ranks[:-span] >= 0) & (ranks[span:] >= 0))
        places = places[texts[places] == texts[places + span]]
        names, span = ranks[places] << 32 | ranks[places + span], 2 * span
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _word_numbers(letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The same number for equal words; the words lie behind one another in ``letters``."""
    ends = np.append(0, np.cumsum(sizes)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    return words.dictionary_encode().indices.to_numpy()


def _collapsed(letters: np.ndarray, sizes: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """For each text its ``kept`` words, joined by single spaces."""
    ends = np.cumsum(sizes + 1)
    spaced, word = np.full(ends[-1] if len(ends) else 0, ord(" "), np.uint8), np.ones(ends[-1] if len(ends) else 0, bool)
    word[ends - 1] = False
    spaced[word] = letters
    chosen = np.repeat(kept, sizes + 1)
    before = np.append(0, np.cumsum(kept))[first]  # kept words before each text
    closing = np.flatnonzero(kept)[before[1:][before[1:] > before[:-1]] - 1]
    chosen[ends[closing] - 1] = False  # no space behind a text's last word
    bounds = np.append(0, np.cumsum(chosen))[np.append(0, ends)[first]].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(spaced[chosen])]).cast(pa.string())


def periodic_runs(docs: DataFrame, least: int = 6, times: int = 4) -> DataFrame:
    """Per row of ``docs``: doc_id, ``runs`` (start, length, period), and ``collapsed``, the text without the repeats.

    Words are what ASCII white space separates, numbered from 0.  A run keeps
    its first period in ``collapsed`` and loses the rest, unless another run's
    repeats cover that too; the words left are joined by single spaces.  A null,
    empty or blank text has no run and an empty ``collapsed``.  Rows with equal
    or null ids are handled one by one; other columns are not used.
    """
    fields = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches):
        for rows, data, offsets in text_blocks(batches):
            starts, ends, first = word_bounds(data, offsets, NOT_SPACE)
            letters, sizes = data[NOT_SPACE[data]], ends - starts
            texts = np.repeat(np.arange(len(rows)), np.diff(first))
            runs = find_runs(_word_numbers(letters, sizes), texts, least, times)
            covers = np.zeros(len(sizes) + 1, np.int64)
            np.add.at(covers, runs[:, 0] + runs[:, 2], 1)
            np.add.at(covers, runs[:, 0] + runs[:, 1], -1)
            bounds = np.searchsorted(runs[:, 0], first).astype(np.int32)
            runs[:, 0] -= first[texts[runs[:, 0]]]
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays([pa.array(c) for c in runs.T.copy()], fields=list(fields)))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], lists, _collapsed(letters, sizes, first, np.cumsum(covers[:-1]) == 0)], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of runs of every document, its longest one, and hashes of all runs and of the collapsed text.

    Of runs of one length the longest is the first, then that of the smallest
    period.  ``runs_sha256`` is of lines ``start,length,period``.
    """
    found = periodic_runs(docs)
    top = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("longest"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        (-F.col("top.longest")).alias("length"),
        "top.period",
        F.call_function("div", -1000 * F.col("top.longest"), F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
