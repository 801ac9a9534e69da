"""Benchmark passages in training documents, found with a positional inverted index.

The index is spread over segments, each holding whole documents: for every
term its positions, in ascending order.  A phrase is looked up segment by
segment.  Its rarest term there gives the possible starts (position minus
offset in the phrase); the offset-adjusted lists of the other terms, next
rarest first, are intersected with them.  What remains are exact matches,
and, with a slack, matches whose terms stand up to so many words off.
Passages that very many documents hold cost no more than others, since no
list ever leaves its segment.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailbank.llm.blocks import ALNUM, text_blocks, word_hashes
from retailbank.llm.stored import stored

WINDOW = 10
#: Benchmark text that is looked up, and broadcast, at a time.
PHRASE_BYTES = 4 << 20


def segment_words(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a segment's texts, one after another, and each text's number of words."""
    blocks = [word_hashes(data, offsets, ALNUM) for _, data, offsets in text_blocks([rows])]
    return np.concatenate([hashes for hashes, _ in blocks]), np.concatenate([np.diff(first) for _, first in blocks])


def build_index(docs: DataFrame) -> DataFrame:
    """Index segments of ``docs`` (doc_id, text), written to the shared folder.

    A segment has its documents' ids and word counts, the sorted hashes of
    its terms, where each term's list ends, and all lists one after another.
    """

    def indexed(batches):
        unique = np.random.default_rng()
        for rows, _, _ in text_blocks(batches, limit=2 << 20):
            hashes, n_words = segment_words(rows)
            places = np.argsort(hashes, kind="stable").astype(np.int32)
            terms, starts = np.unique(hashes[places], return_index=True)
            ends = np.append(starts[1:], len(hashes)).astype(np.int32)[: len(terms)]
            yield pa.RecordBatch.from_pydict({
                "segment": [int(unique.integers(1 << 62))], "doc_ids": [rows["doc_id"].to_pylist()], "n_words": [n_words],
                "terms": [terms.tobytes()], "ends": [ends.tobytes()], "places": [places.tobytes()],
            })

    schema = "segment long, doc_ids array<long>, n_words array<long>, terms binary, ends binary, places binary"
    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(indexed, schema), "positional-index")


def phrases(texts: list[str], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``window`` consecutive words: term hashes (a row each), lengths and the text each is from.

    A text with fewer words is one window, one without words has none.
    """
    raw = [text.encode() for text in texts]
    data, offsets = np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in raw])]).astype(np.int64)
    hashes, first = word_hashes(data, offsets, ALNUM)
    words = np.diff(first)
    count = np.where(words > 0, np.maximum(words - window + 1, 1), 0)
    source = np.repeat(np.arange(len(texts)), count)
    starts = first[:-1][source] + np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count)
    length = np.minimum(words[source], window)
    at = starts[:, None] + np.minimum(np.arange(window), length[:, None] - 1)
    return hashes[at] if len(source) else np.zeros((0, window), np.uint64), length, source


def search_segment(terms: np.ndarray, ends: np.ndarray, places: np.ndarray, first: np.ndarray, windows: np.ndarray, length: np.ndarray, slack: int = 0):
    """Matches in one segment: window number, start and greatest distance of a term from its place."""
    nothing = np.zeros(0, np.int64)
    if not len(terms) or not len(windows):
        return nothing, nothing, nothing
    found = np.minimum(np.searchsorted(terms, windows), len(terms) - 1)
    live = np.flatnonzero((terms[found] == windows).all(axis=1))
    if not len(live):
        return nothing, nothing, nothing
    found, length = found[live], length[live]
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    sizes = ends - begins
    stride = len(places) + 2 * (slack + windows.shape[1]) + 2
    lists = np.repeat(np.arange(len(terms), dtype=np.int64), sizes) * stride + places
    ranked = np.argsort(sizes[found], axis=1, kind="stable")
    offsets = np.minimum(ranked, length[:, None] - 1)
    rarest = found[np.arange(len(live)), ranked[:, 0]]
    n = sizes[rarest]
    window = np.repeat(np.arange(len(live)), n)
    start = places[begins[rarest][window] + np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n)].astype(np.int64) - offsets[window, 0]
    off = np.zeros(len(window), np.int64)
    for column in range(1, windows.shape[1]):
        wanted = found[window, ranked[window, column]] * stride + start + offsets[window, column]
        after = np.searchsorted(lists, wanted)
        gap = np.minimum(np.abs(lists[np.minimum(after, len(lists) - 1)] - wanted), np.abs(wanted - lists[np.maximum(after - 1, 0)]))
        keep = gap <= slack
        window, start, off = window[keep], start[keep], np.maximum(off, gap)[keep]
    keep = start >= 0
    window, start, off = window[keep], start[keep], off[keep]
    doc = np.searchsorted(first, start, "right")
    keep = start + length[window] <= first[np.minimum(doc, len(first) - 1)]
    return live[window[keep]], start[keep], off[keep]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slack: int = 1) -> DataFrame:
    """One row per row of ``docs``: what it shares with the texts of ``benchmark`` (item_id, text).

    ``n_words``; ``n_hit`` words inside exact matches of windows; ``items``,
    the sorted ids of the items matched, as text; ``near_items``, the ids of
    those with a match within ``slack`` words.  Null texts have no words, and
    an item without id marks words but is not listed.
    """
    index = build_index(docs)
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / PHRASE_BYTES))
    hits = None
    for block in range(blocks):
        texts = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        query = docs.sparkSession.sparkContext.broadcast((texts["item"].to_pylist(), *phrases(texts["text"].to_pylist(), window)))

        def searched(batches, query=query):
            names, windows, length, source = query.value
            for batch in batches:
                for at in range(len(batch)):  # one segment at a time, since each is large
                    row = batch.slice(at, 1).to_pylist()[0]
                    first = np.concatenate([[0], np.cumsum(row["n_words"])]).astype(np.int64)
                    terms, ends, places = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["ends"], np.int32), np.frombuffer(row["places"], np.int32)
                    match, start, off = search_segment(terms, ends, places, first, windows, length, slack)
                    doc = np.searchsorted(first, start, "right") - 1
                    order = np.argsort(doc, kind="stable")
                    for own in np.split(order, np.flatnonzero(np.diff(doc[order])) + 1) if len(order) else ():
                        exact = own[off[own] == 0]
                        begin = start[exact] - first[doc[own[0]]]
                        words = np.unique(np.concatenate([np.arange(a, b) for a, b in set(zip(begin.tolist(), (begin + length[match[exact]]).tolist()))] or [np.zeros(0, np.int64)]))
                        listed = lambda x: sorted({names[i] for i in source[match[x]].tolist()} - {None})
                        yield pa.RecordBatch.from_pydict({
                            "segment": [row["segment"]], "place": pa.array([doc[own[0]]], pa.int32()), "words": pa.array([words], pa.list_(pa.int64())),
                            "items": pa.array([listed(exact)], pa.list_(pa.string())), "near_items": pa.array([listed(own)], pa.list_(pa.string())),
                        })

        found = index.mapInArrow(searched, "segment long, place int, words array<long>, items array<string>, near_items array<string>")
        hits = found if hits is None else hits.unionByName(found)
    joined = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
    hits = hits.groupBy("segment", "place").agg(joined("words"), joined("items"), joined("near_items"))
    every = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("place", "doc"))
    none = F.array().cast("array<string>")
    return every.join(hits, ["segment", "place"], "left").select(
        F.col("doc.doc_ids").alias("doc_id"), F.col("doc.n_words").alias("n_words"), F.coalesce(F.size("words"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"),
    )


def benchmark_overlap(spark, folder: str) -> DataFrame:
    """What every row of the ``documents`` table shares with the ``benchmark`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"),
    )
