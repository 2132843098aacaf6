"""The prefix trie against one built with plain dictionaries."""

import hashlib
import random
from collections import defaultdict

import pytest

from revspan.llm import prefixes


def plain_trie(conversations):
    """conversations: number to a tuple of turns."""
    members = defaultdict(list)
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(number)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, sorted(c for c in m if conversations[c] == node))).encode()).hexdigest())
        for node, m in members.items())


@pytest.mark.parametrize("cells", [None, 1 << 16])
def test_trie(spark, monkeypatch, cells):
    if cells:  # a sketch this small takes most first parts for shared
        monkeypatch.setattr(prefixes, "BLOCK", 64)
        cells = 64
    rng = random.Random(8)
    turns = [("user", "hi"), ("assistant", "é😀"), ("", ""), ("user", "hi there"), ("use", "rhi")]
    made = {n: tuple(rng.choices(turns, k=rng.choice([0, 1, 2, 3, 9]))) for n in rng.sample(range(-2000, 9000), 400)}
    made |= {20_000 + n: (turns[0], turns[1], turns[3]) for n in range(3000)}  # one very common conversation
    rows = spark.createDataFrame(
        [(n, [{"role": r, "text": t} for r, t in own] or None, "x") for n, own in made.items()],
        "conv_id long, turns array<struct<role: string, text: string>>, depth string").repartition(5)
    assert sorted(map(tuple, prefixes.prefix_trie(rows, cells=cells).collect()), key=str) == sorted(plain_trie(made), key=str)
    assert prefixes.prefix_trie(rows.where("false")).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "2"), (1, None, "a", None), (1, 2, "a", "3"), (1, 2, "a", "3"), (None, 1, "x", "x"), (2, 1, None, "")]
    found = prefixes.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()} == {
        1: [("a", ""), ("a", "3"), ("a", "3"), ("b", "2")], 2: [("", "")]}
