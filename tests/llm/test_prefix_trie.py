"""The trie of conversations against one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from retailbank.llm.prefix_trie import fattest, gathered, trie_nodes

_SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"


def _plain_nodes(conversations):
    members, ends = {}, {}
    for conv, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or ())
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
        ends.setdefault(path, []).append(conv)
    children = {path: [p for p in members if p[:-1] == path and p] for path in members}

    def below(path):
        found = [path]
        for child in children[path]:
            found += below(child)
        return found

    return sorted(
        (
            min(convs),
            len(path),
            min(members[path[:-1]]) if path else None,
            len(convs),
            len(children[path]),
            sum(not children[p] for p in below(path)),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below(path) if p),
            hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest(),
        )
        for path, convs in members.items()
    )


def _nodes(spark, conversations, **options):
    found = trie_nodes(spark.createDataFrame(conversations, _SCHEMA), **options)
    return sorted(tuple(row) for row in found.collect())


def test_nodes_equal_a_plain_trie(spark):
    # Made-up turns of a few texts, so that conversations share beginnings, end inside others and repeat.
    random.seed(5)
    conversations = []
    for conv in range(120):
        if conversations and random.random() < 0.5:
            turns = list(random.choice(conversations)[1])[: random.randint(0, 12)]
        else:
            turns = []
        turns += [(random.choice(["user", "assistant"]), random.choice(["", "a", "né", "\U0001f600 x"])) for _ in range(random.choice([0, 0, 1, 3, 9]))]
        conversations.append((conv * 7 - 50, turns))
    want = _plain_nodes(conversations)
    assert _nodes(spark, conversations) == want
    assert _nodes(spark, conversations, batches=1) == want


def test_odd_conversations(spark):
    # Made-up turns: nulls, no turns, and a role and text that read alike when joined.
    conversations = [(4, None), (3, []), (9, [(None, None)]), (8, [("", "")]), (7, [("a", "bc")]), (6, [("ab", "c")])]
    assert _nodes(spark, conversations) == _plain_nodes(conversations)
    assert _nodes(spark, []) == []
    assert _nodes(spark, [(1, [])]) == _plain_nodes([(1, [])])


def test_handles_lie_where_the_greatest_power_of_two_divides(spark):
    pairs = [(low, high) for high in range(1, 40) for low in range(high)]
    found = spark.createDataFrame(pairs, "low int, high int").select("low", "high", fattest(F.col("low"), F.col("high")).alias("at")).collect()
    for low, high, at in found:
        assert at == max(range(low + 1, high + 1), key=lambda n: n & -n)


def test_turns_are_gathered_in_order(spark):
    # Made-up turns, one without a number and one repeated.
    turns = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 1, None, "b"), (1, 1, None, "b"), (2, 0, "user", None)]
    found = gathered(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {row.conv_id: [tuple(t) for t in row.turns] for row in found} == {1: [("user", "a"), ("", "b"), ("", "b"), ("user", "c")], 2: [("user", "")]}
