"""Prefix tries against a plain recursion.  All conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from retailflow.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth string"


def brute_force(conversations):
    members, children, totals, found = defaultdict(list), defaultdict(list), {}, set()
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(name)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [totals[child] for child in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below)
        ends = ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
        found.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                   len(below), *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def summary(spark, conversations):
    turns = [(name, i, *turn, "x", None) for name, said in conversations.items() for i, turn in enumerate(said)]
    random.Random(1).shuffle(turns)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    rows = prefix_trie.prefix_summary(spark.createDataFrame(turns, SCHEMA).repartition(3), ids).collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("band, chunk_bits", [(8, 12), (2, 1), (3, 2)])
def test_equals_brute_force(spark, monkeypatch, band, chunk_bits):
    monkeypatch.setattr(prefix_trie, "BAND", band)
    monkeypatch.setattr(prefix_trie, "CHUNK_BITS", chunk_bits)
    rng = random.Random(band)
    conversations = {-3: (), 900: ()}
    for name in range(40):
        start = rng.choice(list(conversations.values()))
        more = tuple((rng.choice(["user", ""]), rng.choice(["a", "é", "ab" * 3000, ""])) for _ in range(rng.choice([0, 1, 3, 9])))
        conversations[name * 7] = start[:rng.randint(0, len(start))] + more
    assert max(map(len, conversations.values())) >= 10
    assert summary(spark, conversations) == brute_force(conversations)


def test_missing_values_and_empty_tables(spark):
    turns = [(1, None, None, None, "", ""), (1, 2, "user", "b", "", ""), (1, 2, "user", "b", "", ""),
             (None, 1, "user", "c", "", "")]
    table = spark.createDataFrame(turns, SCHEMA)
    got = {tuple(r) for r in prefix_trie.prefix_summary(table, table.select("conv_id")).collect()}
    assert got == brute_force({1: (("", ""), ("user", "b"), ("user", "b"))})
    assert prefix_trie.prefix_summary(table.limit(0), table.select("conv_id").limit(0)).count() == 0
    assert prefix_trie.PrefixTrie(table).nodes().count() == 4
