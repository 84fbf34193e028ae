"""The prefix tree against one built in memory."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from quarry.llm.prefixes import prefix_tree


def plainly(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
        ends[tuple(turns)].append(c)
    children = Counter(node[:-1] for node in members if node)
    out = []
    for node, who in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        out.append((min(who), len(node), min(members[node[:-1]]) if node else None, len(who), children[node], sum(not children[n] for n in below), saved, digest))
    return sorted(out, key=str)


@pytest.mark.parametrize("height", [1, 3, 64])
def test_tree_of_made_up_chats(spark, height):
    chats = {c: [("user" if t % 2 else "", f"t{c % 3 if t > 2 else 0}-{t}" * (t % 4)) for t in range(c % 8)] for c in range(1, 40)}
    chats |= {c: [("system", "a common first turn"), ("user", "hi")] for c in range(3000, 4100)}
    rows = [(c, t, role or None, text or None, "x") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    everyone = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert sorted(map(tuple, prefix_tree(turns, everyone, height).collect()), key=str) == plainly(chats)


def test_ties_missing_turns_and_empty_tables(spark):
    rows = [(1, None, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 5, "user", "a"), (2, None, "user", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = plainly({1: [("user", "b"), ("user", "a"), ("user", "a")], 2: [("user", "b"), ("user", "a")]})
    assert sorted(map(tuple, prefix_tree(turns).collect()), key=str) == want
    assert prefix_tree(turns.limit(0)).count() == 0
