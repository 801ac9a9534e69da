"""Near-duplicate documents: an exact Jaccard join over sets of word shingles.

Two sets that are similar enough must share a token among the first few of
either, for any fixed order of all tokens.  Frequent tokens come last in
every order used here, by one fixed-size table of counts over the whole
corpus, and the orders differ in how the rest is shuffled.  Candidates come
from shared tokens in the first order's prefixes; they must share prefix
tokens in the other orders as well before their sets are compared.

Documents with equal sets form one class, and only classes are compared.
What counts is which classes are connected: each token's documents are first
compared with one of them, and only those pairs that are still in different
components afterwards are compared one by one.  Large groups of near copies
thus need few comparisons, and no link between two components is missed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailbank.llm.blocks import NOT_SPACE, mixed, text_blocks, word_hashes
from retailbank.llm.components import components
from retailbank.llm.stored import shuffle_partitions, stored, summed_counts

WORDS = 5
#: Least similarity in per cent.
PERCENT = 80
#: Size of the table of token counts.
SLOTS = 1 << 21


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Each document's distinct 5-word shingles as sorted hashes; a shorter text is one shingle."""
    words, first = word_hashes(data, offsets, NOT_SPACE)
    wide = np.concatenate([words, np.zeros(WORDS - 1, np.uint64)])
    grams = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        grams = grams * np.uint64(0xC2B2AE3D27D4EB4F) + wide[k : len(words) + k]
    grams, out = mixed(grams), []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= WORDS:
            out.append(np.unique(grams[start : end - WORDS + 1]))
        elif end > start:
            digest = hashlib.blake2b(words[start:end].tobytes(), digest_size=8).digest()
            out.append(np.frombuffer(digest, np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def prefix_size(size: int) -> int:
    return size + (-size * PERCENT // 100) + 1


def _slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(20)) % np.uint64(SLOTS)


def prefix(tokens: np.ndarray, counts: np.ndarray, order: int) -> np.ndarray:
    """The first tokens of a set in one of the global orders.

    Order 0 goes by the exact counts, the others by their magnitudes; equals
    are shuffled differently in each.
    """
    common = counts[_slots(tokens)]
    if order:
        common = np.frexp(common.astype(float))[1]
    return tokens[np.lexsort((mixed(tokens + np.uint64(order)), common))[: prefix_size(len(tokens))]]


def token_counts(docs: DataFrame) -> np.ndarray:
    """Roughly how many documents hold a token, by slot, over all documents."""

    def count(batches):
        counts = np.zeros(SLOTS, np.uint32)
        for _, data, offsets in text_blocks(batches):
            tokens = np.concatenate(shingle_sets(data, offsets))
            np.add.at(counts, _slots(tokens).astype(np.int64), np.uint32(1))
        return counts

    return summed_counts(docs.select("text"), SLOTS, count).astype(np.uint32)


def set_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, class) of every document with an id; equal sets have equal classes."""

    def sized(batches):
        for rows, data, offsets in text_blocks(batches):
            sets = shingle_sets(data, offsets)
            names = np.frombuffer(b"".join(hashlib.blake2b(x.tobytes(), digest_size=8).digest() for x in sets), np.int64)
            yield pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"], "n_shingles": pa.array([len(x) for x in sets], pa.int64()), "class": names})

    return stored(docs.mapInArrow(sized, "doc_id long, n_shingles long, class long"), "shingle-classes")


def shared_tokens(docs: DataFrame, counts) -> DataFrame:
    """(token, class, place) of prefix tokens that several classes hold.

    ``place`` is how far from the start of its set's order a token stands, in
    255ths of the prefix, rounded down.  Tokens travel in packed arrays, a
    range of tokens to each task, and most end there as nobody else has them.
    Tokens that are frequent by the counts are shared for certain, so they
    are spread over all tasks instead of meeting in one.
    """
    parts = shuffle_partitions(docs)

    def hot(tokens):
        return counts.value[_slots(tokens)] > 1000 + 8 * int(counts.value.mean())

    def dealt(batches):
        seen: set[bytes] = set()
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def packed():
            tokens, owners, places = (np.concatenate(x) for x in zip(*held))
            held.clear()
            part = np.where(hot(tokens), mixed(tokens ^ owners), tokens) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            part, tokens, owners, places = part[order], tokens[order], owners[order], places[order]
            cuts = np.flatnonzero(np.diff(part)) + 1
            bounds = list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(part)]))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([int(part[a]) for a, _ in bounds], pa.int32()),
                **{name: pa.array([x[a:b].tobytes() for a, b in bounds], pa.binary()) for name, x in (("tokens", tokens), ("classes", owners), ("places", places))},
            })

        for _, data, offsets in text_blocks(batches):
            for tokens in shingle_sets(data, offsets):
                name = hashlib.blake2b(tokens.tobytes(), digest_size=8).digest()
                if len(tokens) and name not in seen:  # one of many copies is enough
                    seen.add(name)
                    chosen = prefix(tokens, counts.value, 0)
                    places = np.arange(len(chosen)) * 255 // len(chosen)
                    held.append((chosen, np.repeat(np.frombuffer(name, np.uint64), len(chosen)), places.astype(np.uint8)))
            if sum(len(x[0]) for x in held) > 250_000:
                yield packed()
        if held:
            yield packed()

    def met(batches):
        rows = [[np.frombuffer(x.as_buffer(), kind) for batch in batches_ for x in batch[name]] for batches_ in [list(batches)] for name, kind in (("tokens", np.uint64), ("classes", np.uint64), ("places", np.uint8))]
        if not rows[0]:
            return
        tokens, owners, places = (np.concatenate(x) for x in rows)
        order = np.lexsort((owners, tokens))
        tokens, owners, places = tokens[order], owners[order], places[order]
        new = np.ones(len(tokens), bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (owners[1:] != owners[:-1])
        tokens, owners, places = tokens[new], owners[new], places[new]
        several = np.zeros(len(tokens), bool)
        several[1:] = tokens[1:] == tokens[:-1]
        several[:-1] |= several[1:]
        several |= hot(tokens)
        for at in range(0, int(several.sum()), 100_000):
            chosen = np.flatnonzero(several)[at : at + 100_000]
            yield pa.RecordBatch.from_pydict({"token": tokens[chosen].view(np.int64), "class": owners[chosen].view(np.int64), "place": places[chosen].astype(np.int32)})

    packed = docs.select("text").mapInArrow(dealt, "part int, tokens binary, classes binary, places binary")
    return packed.repartitionById(parts, "part").mapInArrow(met, "token long, class long, place int")


def profiles(docs: DataFrame, ids: DataFrame, counts) -> DataFrame:
    """(doc_id, second, third, text) of the documents in ``ids``, with their prefixes in two further orders."""

    def profiled(batches):
        for rows, data, offsets in text_blocks(batches):
            sets = shingle_sets(data, offsets)
            orders = {name: pa.array([(prefix(x, counts.value, k) >> np.uint64(32)).astype(np.uint32).view(np.int32) for x in sets], pa.list_(pa.int32())) for k, name in ((1, "second"), (2, "third"))}
            yield pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"], **orders, "text": rows["text"]})

    return stored(docs.join(ids, "doc_id", "left_semi").mapInArrow(profiled, "doc_id long, second array<int>, third array<int>, text string"), "shingle-profiles")


def similar(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that pass the further orders' filters and whose sets are similar enough."""

    def side(name: str, *columns: str) -> DataFrame:
        return known.select(F.col("doc_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))

    filters = pairs.join(side("a", "second", "third"), "a").join(side("b", "second", "third"), "b")
    left = filters.where(F.arrays_overlap("second_a", "second_b") & F.arrays_overlap("third_a", "third_b")).select("a", "b")

    def compared(batches):
        for batch in batches:
            for at in range(0, len(batch), 64):
                rows = batch.slice(at, 64)
                sets = [[x for _, data, offsets in text_blocks([rows], column) for x in shingle_sets(data, offsets)] for column in ("text_a", "text_b")]
                both = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)]
                keep = [100 * n >= PERCENT * (len(x) + len(y) - n) for n, x, y in zip(both, *sets)]
                yield rows.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return left.join(side("a", "text"), "a").join(side("b", "text"), "b").mapInArrow(compared, "a long, b long")


def _open(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Entries of tokens whose documents could still link different components.

    An entry whose place rules out even the smallest set of its token is
    dropped first.
    """
    least = shared.groupBy("token").agg(F.min("size").alias("least"))
    able = shared.join(least, "token").where("reach >= least").drop("least").join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    able = stored(able, "jaccard-entries")
    apart = able.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("token")
    return able.join(apart, "token", "left_semi")


def near_duplicates(docs: DataFrame, rounds: int = 2) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document with an id.

    Documents whose sets have a Jaccard similarity of 0.8 or more are linked;
    ``component_id`` is the smallest id that links lead to.  White space
    separates words, A to Z count as a to z.  Texts without words, null ones
    included, have no shingles and no links.  Rows with equal ids count as
    one document with the links of each.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    counts = docs.sparkSession.sparkContext.broadcast(token_counts(docs))
    sizes = set_classes(docs)
    classes = sizes.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"))
    classes = stored(classes, "shingle-classes")
    first = F.col("size") + F.floor(-F.col("size") * PERCENT / 100) + 1
    place = F.ceil(F.col("place") * first / 255)
    # at this place a set can still share enough tokens with sets of up to ``reach`` tokens
    reach = F.floor(((F.col("size") - place) * (100 + PERCENT) - F.col("size") * PERCENT) / PERCENT)
    shared = stored(shared_tokens(docs, counts).join(classes, "class").select("token", "doc_id", "size", reach.alias("reach")), "shared-tokens")
    known = profiles(docs, shared.select("doc_id").distinct(), counts)

    spark = docs.sparkSession
    groups, links, tested = spark.createDataFrame([], "doc_id long, component long"), None, None
    fits = (F.col("size") <= F.col("other_reach")) & (F.col("other_size") <= F.col("reach")) & (F.col("component") != F.col("other_component"))
    for turn in range(rounds + 1):
        entries = _open(shared, groups)
        if entries.isEmpty():
            break
        others = entries.select("token", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "size", "reach", "component")))
        if turn < rounds:  # one document of each token against the others: the one with most in common, then any
            central = F.col("other_reach") / F.col("other_size") if turn == 0 else F.xxhash64("other_doc_id", F.lit(turn))
            row = F.struct(central.alias("central"), *(c for c in others.columns if c != "token"))
            hubs = others.groupBy("token").agg(F.max(row).alias("hub")).select("token", "hub.*").drop("central")
            pairs = entries.join(hubs, "token")
        else:  # of two components in a token's list, one is not the largest
            largest = entries.groupBy("token", "component").count().groupBy("token").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
            pairs = entries.join(largest, "token").where("component <> largest").join(others, "token")
        pairs = pairs.where(fits).select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = stored(pairs, "jaccard-pairs")
        if pairs.isEmpty() and turn < rounds:
            continue
        tested = pairs if tested is None else tested.unionByName(pairs)
        found = stored(similar(pairs, known), "jaccard-links")
        links = found if links is None else links.unionByName(found)
        if not found.isEmpty():
            groups = components(links.select(F.col("a").alias("src"), F.col("b").alias("dst"))).select(F.col("node").alias("doc_id"), "component")
    heads = classes.join(groups, "doc_id", "left").select("class", F.coalesce("component", "doc_id").alias("component"))
    every = sizes.join(heads, "class", "left")
    return every.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def document_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate group of every row of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
