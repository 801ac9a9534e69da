"""Removal of lines that an earlier document already holds.

The keys of all lines seen so far are kept as sorted runs on levels, each run
a table of (key hash, first document).  A new batch of documents is
merge-joined with the runs: keys found there are old, the others form the
batch's own run, added to the lowest level.  When a level holds ``fan_out``
runs, they are merged into one run of the next level, so a key is rewritten
only a logarithmic number of times and few runs have to be read per batch.

A line's key is the line without ASCII white space at its ends, A to Z in
lower case.  Keys under ``min_chars`` code points are never dropped.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailbank.llm.blocks import text_blocks
from retailbank.llm.stored import stored

MIN_CHARS = 10


def _key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line's key, or None for a short key.  bytes.lower and bytes.strip know ASCII only."""
    key = line.strip()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return hashlib.blake2b(key, digest_size=12).digest()


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row (key, doc_id) per distinct long line key of each document with an id."""

    def keys(batches):
        for rows, data, offsets in text_blocks(batches):
            raw, found, ids = data.tobytes().lower(), [], []
            for doc, start, end in zip(rows["doc_id"].to_pylist(), offsets[:-1], offsets[1:], strict=True):
                own = {_key(line, min_chars) for line in raw[start:end].split(b"\n")} - {None}
                found += own
                ids += [doc] * len(own)
            yield pa.RecordBatch.from_pydict({"key": pa.array(found, pa.binary()), "doc_id": pa.array(ids, pa.int64())})

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(keys, "key binary, doc_id long")


class LineRuns:
    """Levelled sorted runs of the line keys seen so far."""

    def __init__(self, fan_out: int = 3):
        self.fan_out = fan_out
        self.levels: list[list[DataFrame]] = []

    def add(self, firsts: DataFrame) -> None:
        """Add a run of (key, first); merge each level that has ``fan_out`` runs into the next."""
        level, run = 0, stored(firsts.sortWithinPartitions("key"), "line-run")
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fan_out:
                return
            run = stored(self.seen(self.levels[level]).repartition("key").sortWithinPartitions("key"), "line-run")
            self.levels[level] = []
            level += 1

    def seen(self, runs: list[DataFrame] | None = None) -> DataFrame | None:
        """All keys of the given runs, or of all runs; no key is in two of them."""
        runs = [run for level in self.levels for run in level] if runs is None else runs
        both = None
        for run in runs:
            both = run if both is None else both.unionByName(run)
        return both

    def merge(self, keys: DataFrame, last: bool = False) -> DataFrame:
        """Take in a batch of (key, doc_id) and return its repeated keys with the document that keeps each.

        Keys that no run holds belong to their smallest document in the batch.
        With ``last`` set the batch's new keys are not added to the runs.
        """
        batch = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("other"))
        old = self.seen()
        if old is not None:
            batch = batch.join(old.select("key", F.col("first").alias("owner")).hint("merge"), "key", "left")
        else:
            batch = batch.withColumn("owner", F.lit(None).cast("long"))
        batch = stored(batch, "line-batch")
        if not last:
            self.add(batch.where("owner is null").select("key", "first"))
        return batch.where("owner is not null or first < other").select("key", F.coalesce("owner", "first").alias("owner"))


def repeated_lines(docs: DataFrame, batches: int = 4, min_chars: int = MIN_CHARS) -> DataFrame:
    """Per document that loses lines: ``doc_id`` and ``keys``, the keys of the lines to drop.

    The documents arrive in ``batches`` ranges of ids in ascending order.  The
    last batch adds no run, so runs are merged from ``fan_out`` + 1 batches on.
    """
    keys = stored(line_keys(docs, min_chars), "line-keys")
    low, high = keys.agg(F.min("doc_id"), F.max("doc_id")).first()
    runs, dropped, low, high = LineRuns(), None, low or 0, high or 0
    bounds = [low + (high + 1 - low) * i // batches for i in range(batches + 1)]
    for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
        batch = keys.where(F.col("doc_id").between(start, end - 1))
        owners = runs.merge(batch, last=i == batches - 1)
        late = batch.join(owners.hint("merge"), "key").where("doc_id <> owner").select("doc_id", "key")
        dropped = late if dropped is None else dropped.unionByName(late)
    return dropped.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))


def dedup_lines(docs: DataFrame, batches: int = 4, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, and ``n_lines`` and ``n_dropped``.

    A line whose key is in several documents stays only in the one with the
    smallest id, there as often as it occurs.  A null text reads as one empty
    line; documents without an id are kept whole and own no lines; rows with
    equal ids count as one document.  Other columns pass through, but for
    those named ``n_lines`` and ``n_dropped``, which are replaced.
    """
    drops = repeated_lines(docs, batches, min_chars).select(F.col("doc_id").alias("_doc"), F.col("keys").alias("_drop"))
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    joined = docs.select(*others).join(drops, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    fields = [f for f in docs.schema.fields if f.name in others]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", n_lines long, n_dropped long"

    def cleaned(found):
        for batch, _, _ in text_blocks(found):
            texts, lines, gone = [], [], []
            for text, drop in zip(batch["text"], batch["_drop"], strict=True):
                raw = text.as_py() or ""
                lines.append(raw.count("\n") + 1)
                if not drop.is_valid:
                    texts.append(raw)
                    gone.append(0)
                    continue
                keys, split = set(drop.as_py()), raw.split("\n")
                kept = [line for line in split if _key(line.encode().lower(), min_chars) not in keys]
                texts.append("\n".join(kept))
                gone.append(len(split) - len(kept))
            columns = {name: pa.array(texts, batch.schema.field("text").type) if name == "text" else batch[name] for name in others}
            yield pa.RecordBatch.from_pydict(columns | {"n_lines": pa.array(lines, pa.int64()), "n_dropped": pa.array(gone, pa.int64())})

    return joined.mapInArrow(cleaned, schema)


def line_dedup_digest(spark, folder: str) -> DataFrame:
    """Per document of the ``documents`` table: lines, dropped lines and the SHA-256 of what stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
