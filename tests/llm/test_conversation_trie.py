import hashlib
import random
from collections import defaultdict

import pytest

from shoplake.llm.conversation_trie import numbered_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string, top string"


def plainly(rows, conversations):
    """The same tree from whole conversations in memory."""
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((role, text) for *_, role, text in sorted(turns[c])) for c in conversations}
    members = defaultdict(list)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below = [sums[child] for child in children[node]]
        sums[node] = (sum(leaves for leaves, _ in below) or 1, saved + sum(s for _, s in below))
    return sorted((min(own), len(node), min(members[node[:-1]]) if node else -1, len(own), len(children[node]), *sums[node],
                   hashlib.sha256(",".join(str(c) for c in sorted(own) if paths[c] == node).encode()).hexdigest())
                  for node, own in members.items())


def made_up(n, longest, seed):
    """Made-up chats that often go on as an earlier one did."""
    rng, chats = random.Random(seed), [[]]
    rows = []
    for conv_id in range(n):
        start = rng.choice(chats)
        chat = start[: rng.randrange(len(start) + 1)]
        chat = chat + [(rng.choice(["user", "assistant"]), rng.choice("abcdé漢") * rng.randrange(1, 9))
                       for _ in range(rng.randrange(longest))]
        chats.append(chat)
        rows += [(conv_id, turn, *one) for turn, one in enumerate(chat)]
    return rows, list(range(n))


CASES = {
    "short": made_up(60, 6, 1),
    "long": made_up(40, 90, 2),
    "copies": ([(c, t, "user", str(t)) for c in range(50) for t in range(5)], list(range(50))),
    "odd": ([(None, 1, "user", "x"), (1, None, None, None), (1, None, "user", "b"), (1, 2, "user", "a"), (1, 2, "user", "a"),
             (2, 5, "", ""), (2, 6, "user", "b"), (3, 1, "user", "long " * 50_000), (-4, 1, "user", None)], [-4, 1, 2, 3, 9]),
    "without turns": ([], [5, 3]),
    "empty": ([], []),
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("band", [3, 32])
def test_tree_equals_plain_computation(spark, name, band):
    rows, conversations = CASES[name]
    turns = spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA).repartition(4)
    tree = prefix_trie(numbered_turns(turns), spark.createDataFrame([(c,) for c in conversations], "conv_id long"), band)
    found = sorted(tuple(-1 if value is None else value for value in row) for row in tree.collect())
    assert found == plainly(rows, conversations)
