"""The trie of conversations against one built in memory.  All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from sparktally.llm import conversation_trie as trie
from tests.conftest import rows


def expected(conversations):
    """Every node from (id, turns): smallest id, depth, parent's id, conversations, children, leaves, saved bytes, digest of the ids ending there."""
    members, below = defaultdict(list), defaultdict(lambda: [0, 0, 0])
    for conv, said in conversations.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
    for node in sorted(members, key=len, reverse=True):
        below[node][1] += below[node][0] == 0
        below[node][2] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            around = below[node[:-1]]
            around[0] += 1
            around[1] += below[node][1]
            around[2] += below[node][2]
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), *below[node],
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node)).encode()).hexdigest())
                  for node, m in members.items())


@pytest.mark.parametrize("leaf", [2, 64])
def test_nodes_equal_a_trie_in_memory(spark, monkeypatch, leaf):
    monkeypatch.setattr(trie, "LEAF", leaf)
    monkeypatch.setattr(trie, "IDS_EACH", 3)
    pick = random.Random(leaf)
    said = {c: [(pick.choice(["user", "bot"]), pick.choice(["é", "no", ""])) for _ in range(pick.choice([1, 2, 3, 9]))] for c in range(60)}
    said |= {100 + i: said[9][:2] + said[3] for i in range(12)} | {200: [("user", f"line {i % 7}") for i in range(150)], 201: [("user", f"line {i % 7}") for i in range(149)]}
    turns = [(c, i if i else None, r or None, t or None, "x") for c, turns in said.items() for i, (r, t) in enumerate(turns)]  # a null turn comes first
    pick.shuffle(turns)
    frame = spark.createDataFrame([*turns, (None, 1, "user", "of no conversation", "x")], "conv_id int, turn int, role string, text string, depth string")
    more = spark.createDataFrame([(3,), (300,), (None,)], "conv_id int")
    nodes, ends = trie.conversation_trie(frame, more)
    found = nodes.join(trie.end_digests(ends), trie.NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256").fillna(hashlib.sha256().hexdigest(), "ends_sha256")
    assert sorted(map(tuple, found.collect())) == expected({c: tuple(t) for c, t in said.items()} | {300: ()})


def test_repeated_turns_and_empty_tables(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    nodes, _ = trie.conversation_trie(spark.createDataFrame([(1, 0, "user", "ab")] * 3, schema))
    assert rows(nodes.select("depth", "n_convs", "n_leaves")) == [(0, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1)]
    nodes, ends = trie.conversation_trie(spark.createDataFrame([], schema))
    assert nodes.count() == 0 and trie.end_digests(ends).count() == 0
