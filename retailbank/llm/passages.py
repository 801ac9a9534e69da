"""Removal of passages that an earlier document already holds, byte by byte.

A passage is a string of ``LEAST`` bytes.  Each has an anchor, the one of its
``SEED``-byte strings with the smallest hash, so equal passages have equal
anchors wherever they lie.  Neighbouring passages with one anchor form a cell;
a document has one for about every 20 bytes.

Of equal cells, all but those in the smallest document are marked.  This
happens in every task before the shuffle, so a string that very many documents
hold arrives once per task.  The cells left may still share passages if they
have one anchor, as at the ends of a copied passage, and if their texts agree
for ``SIDE`` bytes before or after it, for which short hashes are kept.  The
bytes of such cells are dealt into shards by anchor.  A suffix array of each
shard brings equal passages together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailbank.llm.blocks import mixed, rolling, span_hashes, text_blocks
from retailbank.llm.stored import shuffle_partitions, stored
from retailbank.llm.suffixes import common_prefixes, suffix_array

LEAST = 50
SEED = 12
SIDE = (LEAST - SEED) // 2
#: Cells that a task compares at a time.
HELD = 1 << 20
#: Cells whose bytes a task sends at a time, and bytes that go into one suffix array.
SENT, SHARD_BYTES = 1 << 18, 1 << 21
_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_SLICE = 1 << 22
_FIELDS = (("anchor", np.uint64), ("content", np.uint64), ("doc", np.int64), ("start", np.int64), ("end", np.int64), ("before", np.uint8), ("after", np.uint8))


def anchors(seeds: np.ndarray) -> np.ndarray:
    """For each passage the place of its smallest seed, the first of equals."""
    wide, out = LEAST - SEED + 1, []
    for at in range(0, len(seeds) - wide + 1, _SLICE):
        part = seeds[at : at + _SLICE + wide - 1]
        low = part >> np.uint64(24) << np.uint64(24) | np.arange(len(part), dtype=np.uint64)
        step = 1
        while 2 * step <= wide:
            low, step = np.minimum(low[:-step], low[step:]), 2 * step
        low = np.minimum(low[: len(part) - wide + 1], low[wide - step :])
        out.append((low & np.uint64((1 << 24) - 1)).astype(np.int64) + at)
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def text_cells(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """All cells of a block of documents, as columns in the order of ``_FIELDS``."""
    sums = rolling(_VALUES[data])
    places = np.arange(max(len(data) - SEED + 1, 0))
    seeds = span_hashes(sums, places, places + SEED)
    at = anchors(seeds)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = doc[: len(at)] == doc[LEAST - 1 :] if len(at) else np.zeros(0, bool)
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (doc[1 : len(at)] != doc[: len(at) - 1])
    new[1:] |= whole[1:] != whole[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))
    first, last = first[whole[first]], last[whole[first]] + LEAST - 1
    begin, end, at = offsets[doc[first]], offsets[doc[first] + 1], at[first]
    before = span_hashes(sums, np.maximum(at - SIDE, begin), at).astype(np.uint8)
    after = span_hashes(sums, at + SEED, np.minimum(at + SEED + SIDE, end)).astype(np.uint8)
    return [seeds[at], span_hashes(sums, first, last), np.asarray(rows["doc_id"], np.int64)[doc[first]], first - begin, last - begin, before, after]


def _split(cells: list[np.ndarray]) -> np.ndarray:
    """Sort cells by anchor, content and document in place; which are in the smallest document with their content."""
    order = np.lexsort((cells[2], cells[1], cells[0]))
    cells[:] = [x[order] for x in cells]
    anchor, content, doc = cells[:3]
    new = np.ones(len(doc), bool)
    new[1:] = (content[1:] != content[:-1]) | (anchor[1:] != anchor[:-1])
    heads = np.flatnonzero(new)
    return doc == np.repeat(doc[heads], np.diff(np.append(heads, len(doc))))


def _several(anchor: np.ndarray, side: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which cells share anchor and side with a cell of another document."""
    keys = anchor.astype(np.uint64) << np.uint64(8) | side
    order = np.argsort(keys, kind="stable")
    heads = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))[: len(keys)]
    out = np.zeros(len(keys), bool)
    if len(keys):
        apart = np.minimum.reduceat(doc[order], heads) < np.maximum.reduceat(doc[order], heads)
        out[order] = np.repeat(apart, np.diff(np.append(heads, len(keys))))
    return out


def _spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stretches (doc_id, start, end) to remove, those that overlap merged."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])  # ends ascend with starts
    heads = np.flatnonzero(new)
    if len(doc):
        yield from _stretches(doc[heads], start[heads], end[np.append(heads[1:], len(doc)) - 1])


def _stretches(doc: np.ndarray, start: np.ndarray, end: np.ndarray, anchor: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(doc), 100_000):
        some = slice(at, at + 100_000)
        yield pa.RecordBatch.from_pydict({"doc_id": doc[some], "start": start[some].astype(np.int32), "end": end[some].astype(np.int32), "anchor": pa.nulls(len(doc[some]), pa.int64()) if anchor is None else anchor[some].astype(np.int64)})


def compare_cells(docs: DataFrame) -> DataFrame:
    """Stretches (doc_id, start, end, anchor) of cells that a smaller document holds.

    Those with an anchor are cells that no smaller document holds whole, but
    which may share passages with other cells of that anchor.
    """
    parts = shuffle_partitions(docs)

    def dealt(batches):
        held: list[list[np.ndarray]] = []

        def packed():
            cells = [np.concatenate(x) for x in zip(*held)]
            held.clear()
            first = _split(cells)
            for spans in _spans(*(x[~first] for x in cells[2:5])):  # settled here, only passes through
                yield pa.RecordBatch.from_pydict({"part": pa.array([int(np.random.default_rng().integers(parts))], pa.int32()), "settled": [True]} | {name: [np.asarray(spans[own]).astype(np.int64).tobytes() if (own := {"doc": "doc_id"}.get(name, name)) in spans.schema.names else b""] for name, _ in _FIELDS})
            cells = [x[first] for x in cells]
            part = (cells[0] % np.uint64(parts)).astype(np.int64)
            order = np.lexsort((cells[3], cells[2], part))
            part, cells = part[order], [x[order] for x in cells]
            bounds = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
            pairs = list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
            small = [(cells[0] >> np.uint64(32)).astype(np.uint32), cells[1], cells[2], cells[3].astype(np.uint32), (cells[4] - cells[3]).astype(np.uint8), *cells[5:]]
            yield pa.RecordBatch.from_pydict({"part": pa.array(part[bounds[:-1]], pa.int32()), "settled": np.zeros(len(pairs), bool)} | {name: pa.array([x[a:b].tobytes() for a, b in pairs], pa.binary()) for (name, _), x in zip(_FIELDS, small)})

        for rows, data, offsets in text_blocks(batches):
            held.append(text_cells(rows, data, offsets))
            if sum(len(x[0]) for x in held) >= HELD:
                yield from packed()
        if sum(len(x[0]) for x in held):
            yield from packed()

    def met(batches):
        held = []
        for batch in batches:
            for row in range(len(batch)):
                read = lambda name, kind: np.frombuffer(batch[name][row].as_buffer(), kind)
                if batch["settled"][row].as_py():
                    yield pa.RecordBatch.from_pydict({"doc_id": read("doc", np.int64), "start": read("start", np.int64).astype(np.int32), "end": read("end", np.int64).astype(np.int32), "anchor": pa.nulls(len(read("doc", np.int64)), pa.int64())})
                else:
                    held.append([read(name, {"anchor": np.uint32, "start": np.uint32, "end": np.uint8}.get(name, kind)) for name, kind in _FIELDS])
        if held:
            cells = [np.concatenate(x) for x in zip(*held)]
            held.clear()
            cells[3] = cells[3].astype(np.int64)
            cells[4] = cells[3] + cells[4]
            first = _split(cells)
            yield from _spans(*(x[~first] for x in cells[2:5]))
            cells = [x[first] for x in cells]
            unclear = _several(cells[0], cells[5], cells[2]) | _several(cells[0], cells[6], cells[2])
            yield from _stretches(*(cells[i][unclear] for i in (2, 3, 4, 0)))

    schema = "part int, settled boolean, " + ", ".join(f"{name} binary" for name, _ in _FIELDS)
    return docs.mapInArrow(dealt, schema).repartitionById(parts, "part").mapInArrow(met, "doc_id long, start int, end int, anchor long")


def _gathered(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The given pieces of ``data``, one behind the other."""
    before = np.cumsum(sizes) - sizes
    return data[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


def _shared(anchor: np.ndarray, doc: np.ndarray, start: np.ndarray, size: np.ndarray, data: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Passages of the cells in ``data`` that a cell of a smaller document holds too."""
    place = np.cumsum(size, dtype=np.int64) - size
    order = np.argsort(anchor, kind="stable")
    edges = np.flatnonzero(np.append(True, anchor[order][1:] != anchor[order][:-1]))
    edges, sums = np.append(edges, len(order)), np.append(0, np.cumsum(size[order], dtype=np.int64))
    first = 0
    while first < len(edges) - 1:
        last = max(first + 1, int(np.searchsorted(sums[edges], sums[edges[first]] + SHARD_BYTES, "right")) - 1)
        cells = order[edges[first] : edges[last]]
        first = last
        sizes = size[cells].astype(np.int64)
        ends = np.cumsum(sizes + 1)
        text = np.zeros(ends[-1], np.uint16)
        inside = np.ones(len(text), bool)
        inside[ends - 1] = False
        text[inside] = _gathered(data, place[cells], sizes).astype(np.uint16) + 1
        sorted_ = suffix_array(text)
        new = common_prefixes(text, sorted_)[sorted_] < LEAST
        heads = np.flatnonzero(new)
        counts = np.diff(np.append(heads, len(text)))
        sorted_, group = sorted_[np.repeat(counts > 1, counts)], counts[counts > 1]
        if len(group):
            cell = np.searchsorted(ends, sorted_, "right")
            owner = doc[cells[cell]]
            later = owner > np.repeat(np.minimum.reduceat(owner, np.cumsum(group) - group), group)
            cell, at = cell[later], sorted_[later]
            at = at - (ends - sizes - 1)[cell] + start[cells[cell]]
            yield from _spans(owner[later], at, at + LEAST)


def compare_passages(docs: DataFrame) -> DataFrame:
    """Stretches (doc_id, start, end) of passages that a smaller document holds, in the cells listed in ``open``."""
    parts = shuffle_partitions(docs)
    kinds = {"anchor": np.uint32, "doc": np.int64, "start": np.uint32, "size": np.uint8, "data": np.uint8}

    def dealt(batches):
        held: list[list[np.ndarray]] = []

        def packed():
            anchor, doc, start, size, data = (np.concatenate(x) for x in zip(*held))
            held.clear()
            part = (mixed(anchor.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
            order = np.lexsort((anchor, part))
            place = np.cumsum(size, dtype=np.int64) - size
            bounds = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
            for a, b in zip(bounds[:-1], bounds[1:]):
                some = order[a:b]
                found = (anchor[some], doc[some], start[some], size[some], _gathered(data, place[some], size[some].astype(np.int64)))
                yield pa.RecordBatch.from_pydict({"part": pa.array([part[some[0]]], pa.int32())} | {name: pa.array([x.astype(kind).tobytes()], pa.binary()) for (name, kind), x in zip(kinds.items(), found)})

        for rows, data, offsets in text_blocks(batches):
            owner = np.repeat(np.arange(len(rows)), np.asarray(rows["open"].value_lengths()))
            start, end, anchor = (np.asarray(x) for x in rows["open"].flatten().flatten())
            held.append([anchor.astype(np.uint32), np.asarray(rows["doc_id"])[owner], start, end - start, _gathered(data, offsets[owner] + start, (end - start).astype(np.int64))])
            if sum(len(x[0]) for x in held) >= SENT:
                yield from packed()
        if held:
            yield from packed()

    def met(batches):
        held = [[np.frombuffer(x.as_buffer(), kind) for x in batch[name]] for batch in batches for name, kind in kinds.items()]
        if held:
            yield from _shared(*(np.concatenate([x for column in held[i :: len(kinds)] for x in column]) for i in range(len(kinds))))

    schema = "part int, " + ", ".join(f"{name} binary" for name in kinds)
    return docs.mapInArrow(dealt, schema).repartitionById(parts, "part").mapInArrow(met, "doc_id long, start int, end int, anchor long")


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): the stretches (start, end) of bytes to remove, unmerged, of documents that have any.

    ``docs`` must not have null ids.
    """
    cells = stored(compare_cells(docs), "passage-cells")
    listed = cells.where("anchor is not null").groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "anchor")).alias("open"))
    found = cells.where("anchor is null").unionByName(compare_passages(docs.join(listed, "doc_id")))
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every document; ``kept`` is what stays, as bytes.

    A byte goes if a string of 50 bytes over it also starts in a document
    with a smaller id.  Strings are judged on the whole input.  Null texts
    read as empty, documents without an id are kept whole, and rows with
    equal ids count as one document for what others may keep.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    named, unnamed = docs.where("doc_id is not null"), docs.where("doc_id is null")
    found = repeated_stretches(named)

    def cut(batches):
        for rows, data, offsets in text_blocks(batches):
            kept, removed, runs = [], [], []
            for i, spans in enumerate(rows["spans"]):
                own = data[offsets[i] : offsets[i + 1]]
                if spans.is_valid:
                    pairs = spans.values.flatten()
                    depth = np.zeros(len(own) + 1, np.int64)
                    np.add.at(depth, np.minimum(np.asarray(pairs[0]), len(own)), 1)
                    np.add.at(depth, np.minimum(np.asarray(pairs[1]), len(own)), -1)
                    gone = np.cumsum(depth[:-1]) > 0
                    runs.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0])))
                    removed.append(int(gone.sum()))
                    own = own[~gone]
                else:
                    runs.append(0)
                    removed.append(0)
                kept.append(own.tobytes())
            yield pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"], "n_bytes": np.diff(offsets), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary())})

    joined = named.join(found, "doc_id", "left").unionByName(unnamed.withColumn("spans", F.lit(None).cast(found.schema["spans"].dataType)))
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark, folder: str) -> DataFrame:
    """Repeated bytes of every row of the ``documents`` table, and the SHA-256 of what stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
