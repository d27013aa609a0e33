"""The conversation trie against a plain one built turn by turn."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from zlib import crc32

import pytest

from tidewater.llm import conversation_trie
from tidewater.session import table

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string"


def plain_trie(rows):
    """All nodes of the rebuilt conversations, found by walking every prefix."""
    own = defaultdict(list)
    for r in rows:
        if r.conv_id is not None:
            own[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    shared = {c: crc32(str(c).encode()) % 4 for c in own}
    built = {c: tuple(own.get(c - c % 20, [])[:shared[c]] + turns[shared[c]:]) for c, turns in own.items()}
    members = defaultdict(list)
    for c in sorted(built):
        for d in range(len(built[c]) + 1):
            members[built[c][:d]].append(c)
    below = defaultdict(list)
    for node in members:
        for d in range(len(node) + 1):
            below[node[:d]].append(node)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1

    def words(node):
        return len(re.findall("[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    return sorted((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node],
                   sum(not children[n] for n in below[node]), sum((len(members[n]) - 1) * words(n) for n in below[node]),
                   hashlib.sha256(",".join(str(c) for c in ids if len(built[c]) == len(node)).encode()).hexdigest())
                  for node, ids in members.items())


def found(conversations):
    return sorted(map(tuple, conversation_trie.forked_trie(conversations).collect()))


def made_up(seed, longest, convs=60):
    """Made-up chats of few different turns, so that many share long beginnings."""
    rng = random.Random(seed)
    rows = [(c, t if rng.random() < 0.95 else None, rng.choice(["user", "user", None]), rng.choice(["hi", "hi", "go  on", "", None]), "own")
            for c in range(convs) if c % 7 for t in rng.sample(range(90), rng.randint(1, longest))]
    return rows


@pytest.mark.parametrize("longest", [1, 5, 33])
def test_every_node_and_total_of_short_and_long_conversations(spark, longest):
    rows = made_up(longest, longest)
    # one turn value per conversation is NULL at most, so that the order is certain
    seen, kept = set(), []
    for r in rows:
        if r[1] is not None or r[0] not in seen:
            kept.append(r)
        if r[1] is None:
            seen.add(r[0])
    df = spark.createDataFrame([*kept, (None, 1, "user", "lost", "own")], SCHEMA)
    assert found(df) == plain_trie(df.collect())


def test_equal_conversations_are_one_path(spark):
    df = spark.createDataFrame([(c, t, "user", f"turn {t}", "own") for c in range(0, 4000, 20) for t in (1, 2, 2)], SCHEMA)
    rows = found(df)
    assert rows == plain_trie(df.collect()) and len(rows) == 4


def test_no_conversations_have_no_nodes(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == []


def test_given_conversations(spark, sf0001):
    conversations = table(spark, sf0001, "conversations")
    assert found(conversations) == plain_trie(conversations.collect())
