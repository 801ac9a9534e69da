"""Conversations as a trie of their turns: what they share from their start on.

A node is a sequence of turns that some conversation begins with.  The trie is
stored compacted: an edge holds all turns between two stops, which are the ends
of conversations and the places where they part.  Each turn is known by its
mark, a hash of the conversation up to it.

The edges can be searched like a z-fast trie.  Every edge has a handle, the mark
at the depth that the greatest power of two divides among the edge's own.  A
binary search that probes such depths alone finds where a conversation leaves
the trie in as many lookups as its length has binary digits.  Conversations are
inserted in batches: each is searched for, edges are cut where conversations
leave or end, and only the turns that the trie lacks are compared with others.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailbank.llm.stored import stored

_ROOT = b""
_EDGE = ["above", "top", "base", "marks", "reach"]


def gathered(turns: DataFrame) -> DataFrame:
    """One row per conversation of a table of turns: conv_id and ``turns``, pairs of role and text in order.

    Turns are ordered by number, null first, then by role and text.  A null
    role or text is empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.array_sort(F.collect_list(turn))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def marked(conversations: DataFrame) -> DataFrame:
    """conv_id, ``marks`` (a hash of all turns up to each), ``reach`` (code points up to each) and ``tail``, the last mark.

    The tail of a conversation without turns is that of the root.
    """

    def mark(batches):
        for batch in batches:
            marks, reach, tails = [], [], []
            for turns in batch["turns"].to_pylist():
                last, length, some, lengths = _ROOT, 0, [], []
                for turn in turns or ():
                    role, text = ((turn[part] or "").encode() for part in ("role", "text"))
                    last = hashlib.blake2b(last + len(role).to_bytes(8, "little") + role + text, digest_size=16).digest()
                    length += len(turn["text"] or "")
                    some.append(last)
                    lengths.append(length)
                marks.append(some)
                reach.append(lengths)
                tails.append(last)
            columns = [batch["conv_id"], pa.array(marks, pa.list_(pa.binary())), pa.array(reach, pa.list_(pa.int64())), pa.array(tails, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "marks", "reach", "tail"])

    return conversations.select(F.col("conv_id").cast("long"), "turns").mapInArrow(mark, "conv_id long, marks array<binary>, reach array<long>, tail binary")


def fattest(low: Column, high: Column) -> Column:
    """The number above ``low`` and up to ``high`` that the greatest power of two divides."""
    bits = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", high, bits), bits)


def _end() -> Column:
    return F.col("top") + F.size("marks")


def _cut(edges: DataFrame) -> DataFrame:
    """Edges cut at the depths in ``cuts``, ascending, of which the last is the edge's end."""
    starts = F.concat(F.array("top"), F.slice("cuts", 1, F.size("cuts") - 1))
    pairs = edges.select("*", F.explode(F.arrays_zip(starts.alias("start"), F.col("cuts").alias("stop"))).alias("_part"))
    start, size = F.col("_part.start") - F.col("top"), F.col("_part.stop") - F.col("_part.start")
    return pairs.select(
        F.when(start == 0, F.col("above")).otherwise(F.try_element_at("marks", F.greatest(start, F.lit(1)))).alias("above"),
        F.col("_part.start").alias("top"),
        F.when(start == 0, F.col("base")).otherwise(F.try_element_at("reach", F.greatest(start, F.lit(1)))).alias("base"),
        F.slice("marks", start + 1, size).alias("marks"),
        F.slice("reach", start + 1, size).alias("reach"),
    )


def located(sequences: DataFrame, edges: DataFrame, rounds: int) -> DataFrame:
    """``sequences`` with ``shared``, how many turns the trie already holds, and ``edge``, the last mark of the edge left inside.

    ``edge`` is null where a sequence leaves the trie, or ends, at a stop.
    ``rounds`` is the number of binary digits of the greatest length.
    """
    handles = edges.select(
        F.element_at("marks", fattest(F.col("top"), _end()) - F.col("top")).alias("handle"), F.col("top").alias("_top"), _end().alias("_end"), F.element_at("marks", -1).alias("_tail")
    )
    found = sequences.withColumns({"low": F.lit(0), "high": F.size("marks")})
    for _ in range(rounds):
        open_ = F.col("low") < F.col("high")
        at = F.when(open_, fattest(F.col("low"), F.col("high")))
        probe = F.coalesce(F.try_element_at("marks", at), F.concat("tail", F.lit(b"-")))  # nothing equals the latter
        known = F.col("handle").isNotNull()
        through = F.coalesce(F.try_element_at("marks", F.col("_end")) == F.col("_tail"), F.lit(False))
        found = found.withColumns({"at": at, "probe": probe}).join(handles, F.col("probe") == F.col("handle"), "left").select(
            *sequences.columns,
            F.when(known, F.when(through, F.col("_end")).otherwise(F.col("_top"))).otherwise(F.col("low")).alias("low"),
            F.when(known & ~through, F.col("_top")).when(open_ & ~known, F.col("at") - 1).otherwise(F.col("high")).alias("high"),
        )
    firsts = edges.select(F.col("marks")[0].alias("_first"), F.col("marks").alias("_marks"), F.element_at("marks", -1).alias("_tail"))
    following = F.coalesce(F.try_element_at("marks", F.col("low") + 1), F.concat("tail", F.lit(b"-")))
    same = F.zip_with(F.slice("marks", F.col("low") + 1, F.size("_marks")), "_marks", lambda a, b: F.coalesce(a == b, F.lit(False)))
    passed = F.coalesce(F.size(F.filter(same, lambda x: x)), F.lit(0))
    left = found.withColumn("following", following).join(firsts, F.col("following") == F.col("_first"), "left")
    inside = passed.between(1, F.size("_marks") - 1)
    return left.select(*sequences.columns, (F.col("low") + F.when(F.col("_first").isNull(), 0).otherwise(passed)).alias("shared"), F.when(inside, F.col("_tail")).alias("edge"))


def insert(sequences: DataFrame, edges: DataFrame | None, rounds: int) -> DataFrame:
    """The edges of the trie with ``sequences`` inserted; ``edges`` is None before the first batch."""
    if edges is None:
        leaving = sequences.withColumn("shared", F.lit(0))
    else:
        leaving = stored(located(sequences, edges, rounds), "trie-exits")
    first = F.col("shared") + 1
    rests = leaving.where(F.size("marks") > F.col("shared")).select(
        "tail",
        F.when(F.col("shared") == 0, F.lit(_ROOT)).otherwise(F.try_element_at("marks", F.greatest("shared", F.lit(1)))).alias("above"),
        F.col("shared").alias("top"),
        F.when(F.col("shared") == 0, F.lit(0)).otherwise(F.try_element_at("reach", F.greatest("shared", F.lit(1)))).cast("long").alias("base"),
        F.slice("marks", first, F.size("marks")).alias("marks"),
        F.slice("reach", first, F.size("reach")).alias("reach"),
    )
    steps = rests.select("tail", "top", "above", F.posexplode("marks").alias("nth", "mark"), F.col("marks").alias("all"))
    steps = steps.select("tail", (F.col("top") + F.col("nth") + 1).alias("depth"), "mark", F.when(F.col("nth") == 0, F.col("above")).otherwise(F.try_element_at("all", F.greatest("nth", F.lit(1)))).alias("before"))
    forks = steps.select("before", "mark").distinct().groupBy("before").count().where("count > 1").select(F.col("before").alias("mark"))
    stops = forks.unionByName(rests.select(F.col("tail").alias("mark"))).distinct()
    cuts = steps.join(stops, "mark", "left_semi").groupBy("tail").agg(F.array_sort(F.collect_list("depth")).alias("cuts"))
    fresh = _cut(rests.join(cuts, "tail")).groupBy(F.element_at("marks", -1).alias("tail")).agg(*(F.first(c).alias(c) for c in _EDGE)).select(*_EDGE)
    if edges is None:
        return fresh
    left_at = leaving.where("edge is not null").select("edge", "shared").distinct().groupBy("edge").agg(F.array_sort(F.collect_list("shared")).alias("inner"))
    cut_old = edges.join(left_at, F.element_at("marks", -1) == F.col("edge"), "left").withColumn("cuts", F.concat(F.coalesce("inner", F.array().cast("array<int>")), F.array(_end())))
    return _cut(cut_old).unionByName(fresh)


def member_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of each tail's conv_ids in ascending order, joined by commas: ``tail`` and ``ends_sha256``.

    A tail that very many conversations share is sorted and written out by many
    tasks; one task then only hashes its pieces one after another.
    """

    def joined(batches):
        for batch in batches:
            last, pieces = None, []
            for tail, conv in zip(batch["tail"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
                if tail != last:
                    pieces.append((tail, conv, []))
                    last = tail
                pieces[-1][2].append(str(conv))
            yield pa.RecordBatch.from_pylist([{"tail": t, "first": f, "ids": ",".join(ids)} for t, f, ids in pieces], pa.schema([("tail", pa.binary()), ("first", pa.int64()), ("ids", pa.string())]))

    def hashed(batches):
        last, state, form = None, None, pa.schema([("tail", pa.binary()), ("ends_sha256", pa.string())])
        for batch in batches:
            done = []
            for tail, ids in zip(batch["tail"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if tail == last:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append({"tail": last, "ends_sha256": state.hexdigest()})
                last, state = tail, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist(done, form)
        if state:
            yield pa.RecordBatch.from_pylist([{"tail": last, "ends_sha256": state.hexdigest()}], form)

    pieces = members.repartitionByRange("tail", "conv_id").sortWithinPartitions("tail", "conv_id").mapInArrow(joined, "tail binary, first long, ids string")
    return pieces.repartition("tail").sortWithinPartitions("tail", "first").mapInArrow(hashed, "tail binary, ends_sha256 string")


_SUMS = {"convs": F.sum, "low": F.min, "leaves": F.sum, "told": F.sum, "held": F.sum}


def _totals(stops: DataFrame) -> DataFrame:
    """Sum the columns of ``_SUMS`` over each stop's subtree.

    Every round doubles how far below a stop its sums reach, and how far above
    it its ``up`` lies, so a trie as deep as the longest conversation takes few
    rounds.
    """
    while not stops.where("up is not null").isEmpty():
        gains = stops.where("up is not null").groupBy("up").agg(*(f(c).alias(f"_{c}") for c, f in _SUMS.items()))
        higher = stops.select(F.col("tail").alias("_at"), F.col("up").alias("_higher"))
        added = {c: F.least(c, f"_{c}") if f is F.min else F.col(c) + F.coalesce(f"_{c}", F.lit(0)) for c, f in _SUMS.items()}
        summed = stops.join(gains.withColumnRenamed("up", "_up"), F.col("tail") == F.col("_up"), "left").withColumns(added)
        stops = stored(summed.join(higher, F.col("up") == F.col("_at"), "left").select("tail", "children", F.col("_higher").alias("up"), *_SUMS), "trie-totals")
    return stops


def trie_nodes(conversations: DataFrame, batches: int = 3) -> DataFrame:
    """One row per node of the trie of ``conversations`` (conv_id, ``turns`` with role and text).

    conv_id is the smallest of the conversations that begin with the node's
    turns and ``parent_conv_id`` that of the node a turn shorter, null for the
    root.  ``n_convs`` counts those conversations, ``n_children`` the nodes a
    turn longer, ``n_leaves`` the nodes below without any (or the node itself).
    ``saved_tokens`` is how many code points the node's subtree stores once
    instead of again for each further conversation.  ``ends_sha256`` is a hash
    of the conversations that end there.

    A null role or text is empty, null turns are none.  Conversations without
    turns belong to the root alone; without any conversation there is no node.
    """
    members = stored(marked(conversations), "trie-conversations")
    copies = members.groupBy("tail").agg(F.count(F.lit(1)).alias("convs"), F.min("conv_id").alias("low"), F.first("marks").alias("marks"), F.first("reach").alias("reach"))
    copies = stored(copies, "trie-sequences")
    sequences = copies.where("tail <> X''").select("tail", "marks", "reach")
    rounds = int(sequences.agg(F.coalesce(F.max(F.size("marks")), F.lit(0))).first()[0]).bit_length()
    edges = None
    for batch in range(batches):
        edges = stored(insert(sequences.where(F.pmod(F.crc32("tail"), F.lit(batches)) == batch), edges, rounds), "trie-edges")

    above = edges.groupBy("above").agg(F.count(F.lit(1)).alias("children"))
    below = edges.select(F.element_at("marks", -1).alias("tail"), F.col("above").alias("up"), (F.element_at("reach", -1) - F.col("base")).alias("held"))
    root = copies.agg(F.count(F.lit(1)).alias("n")).where("n > 0").select(F.lit(_ROOT).alias("tail"), F.lit(None).cast("binary").alias("up"), F.lit(0).cast("long").alias("held"))
    ends = copies.select("tail", "convs", "low", (F.col("convs") * F.coalesce(F.try_element_at("reach", F.lit(-1)), F.lit(0))).alias("told"))
    stops = below.unionByName(root).join(ends, "tail", "left").join(above.withColumnRenamed("above", "tail"), "tail", "left")
    zero = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("convs", "told", "children")}
    totals = _totals(stored(stops.withColumns(zero).withColumn("leaves", (F.col("children") == 0).cast("long")), "trie-totals"))

    upper = totals.select(F.col("tail").alias("above"), F.col("low").alias("upper"))
    lines = edges.withColumn("tail", F.element_at("marks", -1)).join(upper, "above")
    lines = lines.select("tail", "top", "base", "reach", "upper").unionByName(root.select("tail", F.lit(-1).alias("top"), F.lit(0).cast("long").alias("base"), F.array(F.lit(0).cast("long")).alias("reach"), F.lit(None).cast("long").alias("upper")))
    whole = lines.join(totals, "tail").join(member_digests(members.select("tail", "conv_id")), "tail", "left")
    nodes = whole.select("*", F.posexplode("reach").alias("nth", "_"))
    last = F.col("nth") == F.size("reach") - 1
    start = F.when(F.col("nth") == 0, F.col("base")).otherwise(F.try_element_at("reach", F.greatest("nth", F.lit(1))))
    return nodes.select(
        F.col("low").alias("conv_id"),
        (F.col("top") + F.col("nth") + 1).cast("long").alias("depth"),
        F.when(F.col("nth") == 0, F.col("upper")).otherwise(F.col("low")).alias("parent_conv_id"),
        F.col("convs").alias("n_convs"),
        F.when(last, F.col("children")).otherwise(1).cast("long").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        ((F.col("told") - F.col("convs") * start) - (F.col("held") - (start - F.col("base")))).alias("saved_tokens"),
        F.coalesce(F.when(last, F.col("ends_sha256")), F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
