"""The prefix tree against a plain version, on chat turns made up for these tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from segmint.llm.conversation_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, ids string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    rows, leaves, saved = [], {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in members[node] if conversations[c] == node)
        above = members[node[:-1]][0] if node else None
        rows.append((members[node][0], len(node), above, len(members[node]), len(children[node]), leaves[node], saved[node],
                     sha256(ends.encode()).hexdigest()))
    return rows


def key(row):
    return tuple(str(v) for v in row)


@pytest.mark.parametrize("turns_each", [1, 4])
def test_tree_equals_a_plain_one(spark, turns_each):
    draw = random.Random(turns_each)
    conversations = {c: tuple((draw.choice(["user", "é"]), draw.choice(["", "a", "日本"])) for _ in range(draw.randint(0, turns_each)))
                     for c in range(300)}
    conversations |= {c: (("user", "hello"), ("bot", "hello")) for c in range(1000, 1400)}  # one large group of copies
    rows = [(c, t, *turn, "x", "y") for c, turns in conversations.items() for t, turn in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(7), ids).select(COLUMNS).collect()
    assert sorted(map(tuple, found), key=key) == sorted(plain(conversations), key=key)


def test_odd_rows(spark):
    rows = [(1, 2, "a", "last"), (1, None, None, None), (1, 2, "a", "last"), (None, 1, "a", "b"), (2, None, "", "")]
    found = prefix_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    expected = plain({1: (("", ""), ("a", "last"), ("a", "last")), 2: (("", ""),)})
    assert sorted(map(tuple, found.select(COLUMNS).collect()), key=key) == sorted(expected, key=key)


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
