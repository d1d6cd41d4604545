"""The tree of shared beginnings against a dictionary of all beginnings, on made-up turns."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from wxrisk.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, path string, high int"


def every_beginning(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        rows.append((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
            leaves[node], saved[node], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(rows, key=lambda r: r[:2])


@pytest.fixture
def short_blocks(spark):
    """Blocks of three paths, so that most nodes span several."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, 3)
    yield
    spark.conf.set(name, before)


def test_tree_of_beginnings(spark, short_blocks):
    random = np.random.default_rng(11)
    conversations = {}
    for conv in range(120):
        turns = [(str(random.choice(["user", "assistant"])), str(random.choice(["", "a", "é", "hello there"]))) for _ in range(random.integers(0, 6))]
        conversations[conv * 3] = turns if conv % 3 else [("user", "often")] * 2  # a third are the same
    conversations[1] = [("user", "long")] * 300
    conversations[2] = [("user", "long")] * 299 + [("user", "x" * 2_000_000)]
    rows = [(c, t, role, text or None, "p", 0) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "no conversation", "p", 0)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(7)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    got = sorted(map(tuple, prefixes.prefix_tree(turns, ids).collect()), key=lambda r: r[:2])
    assert got == every_beginning(conversations)


def test_order_of_turns_and_empty_tables(spark):
    rows = [(1, 2, "b", "last"), (1, None, None, None), (1, 1, "b", "x"), (1, 1, "a", "y"), (1, 1, "b", "x"), (2, 0, "", ""), (2, 5, "a", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = {1: [("", ""), ("a", "y"), ("b", "x"), ("b", "x"), ("b", "last")], 2: [("", ""), ("a", "y")]}
    assert sorted(map(tuple, prefixes.prefix_tree(turns).collect()), key=lambda r: r[:2]) == every_beginning(expected)
    assert prefixes.prefix_tree(turns.where("conv_id > 9")).count() == 0
    alone = prefixes.prefix_tree(turns.where("conv_id > 9"), turns.select("conv_id")).collect()
    assert [tuple(r)[:7] for r in alone] == [(1, 0, None, 2, 0, 1, 0)]
