import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tierflow.llm import prefix_tries as tries


def plain(conversations):
    """Every node from a dictionary of beginnings."""
    members, size = defaultdict(list), {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for node in members:
        size[node] = len(node[-1][1].encode()) if node else 0
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def subtree(node):
        yield node
        for child in children[node]:
            yield from subtree(child)

    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        below = list(subtree(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                    sum(not children[n] for n in below), sum((len(members[n]) - 1) * size[n] for n in below), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def rows_of(conversations):
    rows = [(conv, None, None, None, "x") for conv in conversations]
    return rows + [(conv, i, role or None, text or None, "x") for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]


SCHEMA = "conv_id long, position int, role string, text string, key string"


@pytest.mark.parametrize("shard_turns", [1, 7, 100_000])
def test_equals_a_dictionary_of_beginnings(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(tries, "SHARD_TURNS", shard_turns)
    pick = random.Random(shard_turns)
    # Made-up turns with few distinct texts, so that beginnings are shared; some conversations have no turns.
    turn = [("user", "a"), ("user", ""), ("", "é"), ("assistant", "a"), ("assistant", "bb")]
    found = {c - 5: [pick.choice(turn) for _ in range(pick.choice([0, 0, 1, 2, 3, 3, 4, 6]))] for c in range(300)}
    found |= {c: turn[:3] for c in range(1000, 1200)}  # one conversation many times
    df = spark.createDataFrame(rows_of(found), SCHEMA).repartition(6)
    got = tries.shared_beginnings(df)
    assert sorted(map(tuple, got.collect()), key=str) == plain(found)


def test_long_conversation_one_member_and_no_rows(spark):
    long = {7: [("user", str(i)) for i in range(3000)]}
    got = tries.shared_beginnings(spark.createDataFrame(rows_of(long), SCHEMA)).collect()
    assert len(got) == 3001 and {(r.n_convs, r.n_leaves, r.saved_tokens) for r in got} == {(1, 1, 0)}
    assert tries.shared_beginnings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_double_array_finds_every_pair_and_nothing_else():
    trie, random_ = tries.DoubleArray(), np.random.default_rng(1)
    turns = np.sort(random_.choice(5000, 600, replace=False))
    trie.add(np.zeros(600, np.int64), turns)
    level = trie.step(np.zeros(600, np.int64), turns)
    parent = np.repeat(level, random_.integers(0, 5, 600))
    below = np.concatenate([np.sort(random_.choice(5000, n, replace=False)) for n in np.unique(parent, return_counts=True)[1]])
    parent = np.sort(parent)
    trie.add(parent, below)
    after = trie.step(parent, below)
    assert len(np.unique(np.concatenate([[0], level, after]))) == 1 + len(level) + len(after)
    with pytest.raises(LookupError):
        trie.step(level[:1], np.setdiff1d(np.arange(5000), below[parent == level[0]])[:1])
