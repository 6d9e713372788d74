"""The prefix trie against a plain dictionary of prefixes, on made-up chat turns."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from stagewise.llm import conversation_trie, ordered_groups

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    members, children = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    for node in members:
        children.setdefault(node[:-1] if node else None, []).append(node)
    saved, leaves, rows = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[n] for n in below)
        leaves[node] = sum(leaves[n] for n in below) or 1
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows[min(members[node]), len(node)] = (parent, len(members[node]), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())
    return rows


def as_rows(trie) -> dict[tuple[int, int], tuple]:
    return {(r[0], r[1]): tuple(r)[2:] for r in trie.collect()}


def test_trie_equals_a_dictionary_of_prefixes(spark):
    random = np.random.default_rng(3)
    rows = []
    for conv in (*range(-20, 1500), 10 ** 15):  # 600 of them are copies of one conversation
        length = 4 if conv >= 900 else int(random.integers(1, 6))
        for turn in range(length):
            text = "same words here" if conv >= 900 else [None, "", "yes", "two\twords ", "x " * 3000][random.choice(5, p=[0.1, 0.1, 0.4, 0.39, 0.01])]
            rows.append((conv, [None, 3, 7, 7, 9][turn], [None, "user", "tool"][turn % 3], text, "clash"))
    rows += [(5, 40, "user", "again", "")] * 3  # repeated rows are turns of their own
    rows += [(7, k, "user", f"turn {k % 5}", "") for k in range(10, 3000)]  # one very long conversation
    conversations = {}
    for conv, turn, role, text, _ in rows:
        conversations.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    conversations = {c: [t[2:] for t in sorted(turns)] for c, turns in conversations.items()}
    assert as_rows(conversation_trie.conversation_trie(spark.createDataFrame(rows, TURNS).repartition(7))) == plain_trie(conversations)


def test_conversations_without_turns_end_at_the_root(spark):
    turns = conversation_trie.digest_turns(spark.createDataFrame([(1, 0, "user", "hello", "")], TURNS))
    found = conversation_trie.prefix_trie(turns, spark.createDataFrame([(1,), (2,), (12,)], "conv_id long"))
    assert as_rows(found) == plain_trie({1: [("user", "hello")], 2: [], 12: []})
    assert as_rows(conversation_trie.conversation_trie(spark.createDataFrame([], TURNS))) == {}


def test_running_totals_continue_across_ranges(spark):
    rows = [("hot", k, k // 300) for k in range(3000)] + [("small", k, 9) for k in range(8)] + [("tail", k, 9 + k // 5) for k in range(20)]
    frame = spark.createDataFrame(rows, "name string, k long, part int").repartition(7)
    ahead = ordered_groups.running(frame, "name", ["k"], {"before": F.col("k")})
    both = ordered_groups.running(ahead, "name", ["k"], {"after": F.col("k")}, backwards=True)
    values = {name: [k for n, k, _ in rows if n == name] for name in ("hot", "small", "tail")}
    want = sorted((name, k, sum(ks[:i + 1]), sum(ks[i:])) for name, ks in values.items() for i, k in enumerate(ks))
    assert sorted(tuple(r) for r in both.select("name", "k", "before", "after").collect()) == want
