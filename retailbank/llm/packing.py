"""Packing of tokenised documents into training sequences of one length.

Only the counts of pieces by length, a table as short as a sequence, decide
which lengths share a sequence.  Large lengths are sorted and cut into groups
of equally many pieces, and every length is rounded up to its group's
greatest.  With so few sizes, fillings of a sequence are optimised one after
another, each used as often as its sizes last.  Then actual lengths take the
rounded ones' places, and small pieces go where they fit best.  Every piece
finds its place in that plan from its length and its number among the pieces
of that length.
"""

from __future__ import annotations

import base64
import json
import os
from bisect import bisect_left, insort
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailbank.llm.stored import stored

CAPACITY = 2048
END_ID = 0
#: Sizes that large lengths are rounded up to.
GROUPS = 64
#: Lots of batches whose pieces are first counted on their own.
LOTS = 4096
#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache
def encoder(tokenizer: str):
    """A function from a text to the ids that the tokenizer ``<tokenizer>.json`` gives it.

    Its ranks, in ``<tokenizer>.tiktoken``, do the same several times faster,
    but not for white space of some 100,000 characters on end; such texts take
    the slower way.  A special token's name in a text becomes that token.
    """
    import tiktoken
    import tokenizers

    with open(f"{tokenizer}.tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(f"{tokenizer}.json", encoding="utf-8") as description:
        special = {token["content"]: token["id"] for token in json.load(description)["added_tokens"]}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids_of(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            return tokenizers.Tokenizer.from_file(f"{tokenizer}.json").encode(text, add_special_tokens=False).ids

    return ids_of


def tokenised(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of every document: doc_id, piece, start, length, ids, and ``batch`` and ``nth``.

    A document's ids end with ``END_ID``; a null text has no other.  Only
    longer documents are cut, all pieces but the first being full.  ``nth``
    numbers the pieces of one length within a batch.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")

    def cut(batches):
        ids_of, unique, end = encoder(tokenizer), np.random.default_rng(), [END_ID]
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows, name, seen = [], int(unique.integers(1 << 62)), defaultdict(int)
                some = batch.slice(at, 256)
                for doc, text in zip(some["doc_id"].to_pylist(), some["text"].to_pylist(), strict=True):
                    ids = np.array(ids_of(text or "") + end, "<u4").tobytes()
                    size, start, piece = len(ids) // 4, 0, 0
                    while start < size:
                        length = (size - start - 1) % capacity + 1
                        rows.append((doc, piece, start, length, ids[4 * start : 4 * (start + length)], name, seen[length]))
                        seen[length] += 1
                        start, piece = start + length, piece + 1
                columns = zip(*rows) if rows else [[]] * 7
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()))], ["doc_id", "piece", "start", "length", "ids", "batch", "nth"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary, batch long, nth long")


def size_groups(counts: np.ndarray, least: int, groups: int) -> list[tuple[int, list[int]]]:
    """(greatest length, lengths in descending order) of groups of about equally many pieces."""
    lengths = [x for x in range(len(counts) - 1, least - 1, -1) if counts[x]]
    share, out, held = max(1, sum(int(counts[x]) for x in lengths) / groups), [], 0
    for length in lengths:
        if not out or held >= share * len(out):
            out.append((length, []))
        out[-1][1].append(length)
        held += int(counts[length])
    return out


def fullest(sizes: list[int], left: list[int], room: int) -> dict[int, int]:
    """How many of each size (descending) fill ``room`` best, never more than are left; larger sizes first."""
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for i in range(len(sizes) - 1, -1, -1):
        if left[i] and sizes[i] <= room:
            before = reach
            for _ in range(min(left[i], room // sizes[i])):
                reach |= (reach << sizes[i]) & mask
            steps.append((i, before, reach))
    at, chosen = reach.bit_length() - 1, {}
    for i, before, _ in reversed(steps):
        while at >= sizes[i] and chosen.get(i, 0) < left[i]:
            rest = at - sizes[i]
            used = chosen.get(i, 0) + 1
            if not _reachable(before, sizes[i], left[i] - used, rest):
                break
            chosen[i], at = used, rest
    return chosen


def _reachable(before: int, size: int, copies: int, total: int) -> bool:
    """Whether ``total`` is a sum in ``before`` plus at most ``copies`` times ``size``."""
    while total >= 0 and copies >= 0:
        if before >> total & 1:
            return True
        total, copies = total - size, copies - 1
    return False


def plan(counts: np.ndarray, least: int, groups: int, capacity: int = CAPACITY) -> tuple[int, np.ndarray]:
    """Number of sequences, and rows (length, first, sequence, offset, times) of where pieces go.

    Of a length's pieces, number ``first + k`` goes to ``sequence + k`` for
    ``k`` below ``times``.  ``counts[x]`` pieces have length ``x``.
    """
    rows, placed, sequences = [], defaultdict(int), 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free tokens: runs (sequence, times)

    def put(length: int, sequence: int, free: int, times: int) -> None:
        rows.append((length, placed[length], sequence, capacity - free, times))
        placed[length] += times

    large = size_groups(counts, least, groups)
    sizes, left = [size for size, _ in large], [sum(int(counts[x]) for x in lengths) for _, lengths in large]
    queues = [[[x, int(counts[x])] for x in lengths] for _, lengths in large]
    for i in range(len(sizes)):
        while left[i]:
            left[i] -= 1
            chosen = fullest(sizes[i:], left[i:], capacity - sizes[i])
            left[i] += 1
            filling = defaultdict(int, {i + j: n for j, n in chosen.items()})
            filling[i] += 1
            times = min(left[j] // n for j, n in filling.items())
            runs = [(sequences, times, capacity)]
            sequences += times
            for j, n in sorted(filling.items()):
                left[j] -= n * times
                for _ in range(n):  # actual lengths take the places of the rounded size
                    after = []
                    for sequence, many, free in runs:
                        while many:
                            length, have = queues[j][0]
                            some = min(have, many)
                            put(length, sequence, free, some)
                            after.append((sequence, some, free - length))
                            sequence, many = sequence + some, many - some
                            queues[j][0][1] -= some
                            if not queues[j][0][1]:
                                queues[j].pop(0)
                    runs = after
            for sequence, many, free in runs:
                room[free].append((sequence, many))
    frees = sorted(room)
    for length in range(min(least, capacity + 1) - 1, 0, -1):
        count = int(counts[length])
        while count:
            at = bisect_left(frees, length)
            if at == len(frees):  # new sequences for as many as fill them
                times = max(1, count // (capacity // length))
                if capacity not in room or not room[capacity]:
                    insort(frees, capacity)
                room[capacity].append((sequences, times))
                sequences += times
                continue
            free = frees[at]
            sequence, many = room[free].pop()
            some = min(many, count)
            if some < many:
                room[free].append((sequence + some, many - some))
            if not room[free]:
                frees.pop(at)
            put(length, sequence, free, some)
            count -= some
            if not room[free - length]:
                insort(frees, free - length)
            room[free - length].append((sequence, some))
    return sequences, np.array(rows, np.int64).reshape(-1, 5)


def best_plan(counts: np.ndarray, capacity: int = CAPACITY) -> tuple[int, np.ndarray]:
    """The plan with the fewest sequences over some limits of what counts as large.

    Large lengths share ``GROUPS`` sizes, so most are rounded up.  The higher
    the limit, the more small pieces are left to fill what rounding leaves open.
    """
    ideal = -(-int((counts * np.arange(len(counts))).sum()) // capacity)
    best = None
    for share in (0.125, 0.25, 0.34, 0.45, 0.5):
        found = plan(counts, int(share * capacity) + 1, GROUPS, capacity)
        best = found if best is None or found[0] < best[0] else best
        if best[0] <= ideal:
            break
    return best


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` in place of ``batch`` and ``nth``.

    ``pieces`` must be a stored table, since its numbering must not change.
    """
    batches = pieces.groupBy("batch", "length", F.pmod("batch", F.lit(LOTS)).alias("lot")).agg(F.count(F.lit(1)).alias("many"))
    batches = stored(batches, "packing-counts")

    def before(group: list[str], order: str) -> Column:
        return F.coalesce(F.sum("many").over(Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # A length that nearly every batch holds is numbered lot by lot.
    lots = batches.groupBy("length", "lot").agg(F.sum("many").alias("many")).select("length", "lot", before(["length"], "lot").alias("in_lots"))
    within = batches.withColumn("in_lot", before(["length", "lot"], "batch"))
    batches = stored(within.join(lots, ["length", "lot"]).withColumn("earlier", F.col("in_lots") + F.col("in_lot")), "packing-batches")
    counts = np.zeros(capacity + 1, np.int64)
    for row in batches.groupBy("length").agg(F.sum("many").alias("many")).collect():  # one row per length
        counts[row["length"]] = row["many"]
    _, rows = best_plan(counts, capacity)
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    shared = pieces.sparkSession.sparkContext.broadcast(rows)  # its size depends on the capacity alone
    numbered = pieces.join(batches.select("batch", "length", "earlier"), ["batch", "length"]).withColumn("number", F.col("earlier") + F.col("nth")).drop("batch", "nth", "earlier")
    kept = [f for f in numbered.schema.fields if f.name != "number"]

    def placed(found):
        table = shared.value
        keys = table[:, 0] << 48 | table[:, 1]
        for batch in found:
            number = np.asarray(batch["number"], np.int64)
            at = np.searchsorted(keys, np.asarray(batch["length"], np.int64) << 48 | number, "right") - 1
            yield pa.RecordBatch.from_pydict({f.name: batch[f.name] for f in kept} | {"sequence_id": table[at, 2] + number - table[at, 1], "offset": table[at, 3]})

    return numbered.mapInArrow(placed, "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept) + "sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Where every piece of every document goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Rows with equal or null ids are packed like any others.
    """
    pieces = tokenised(docs, tokenizer, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return place(stored(pieces, "packing-pieces"), capacity)


def packed_sequences(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The sequences themselves, for training: sequence_id and ``ids``, their token ids as 32-bit numbers."""
    placed = place(stored(tokenised(docs, tokenizer, capacity), "packing-pieces"), capacity)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda a, x: F.concat(a, x["ids"])).alias("ids"))


def document_packing(spark, folder: str) -> DataFrame:
    """Packing of the whole ``documents`` table into sequences of 2,048 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
