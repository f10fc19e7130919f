"""The prefix tree of conversations against a plain dictionary, on made-up chat turns."""

import hashlib
import re
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from eventide.llm import conversation_trie, tree_totals

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_tree(rows):
    convs = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    first = {conv: [turn[2:] for turn in sorted(turns)] for conv, turns in convs.items()}
    built, nodes, below, totals = {}, defaultdict(list), defaultdict(list), {}
    for conv, own in first.items():
        given = zlib.crc32(str(conv).encode()) % 4
        built[conv] = first.get(conv - conv % 20, [])[:given] + own[given:]
        for depth in range(len(built[conv]) + 1):
            nodes[tuple(built[conv][:depth])].append(conv)
    for node in nodes:
        if node:
            below[node[:-1]].append(node)
    for node in sorted(nodes, key=len, reverse=True):
        saved = (len(nodes[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        totals[node] = sum(totals[child][0] for child in below[node]) or 1, saved + sum(totals[child][1] for child in below[node])
    return {(min(members), len(node)): (
        min(nodes[node[:-1]]) if node else None, len(members), len(below[node]), *totals[node],
        hashlib.sha256(",".join(str(conv) for conv in sorted(members) if len(built[conv]) == len(node)).encode()).hexdigest())
        for node, members in nodes.items()}


def tree_of(turns):
    conv = F.col("conv_id")
    heads = conversation_trie.with_shared_heads(conversation_trie.numbered_turns(turns), conv - conv % 20, F.crc32(conv.cast("string")) % 4)
    found = conversation_trie.prefix_tree(*heads).collect()
    out = {(row.conv_id, row.depth): tuple(row)[2:] for row in found}
    assert len(out) == len(found)
    return out


def test_tree_equals_a_plain_one(spark, monkeypatch):
    """Copies, long conversations in slices, nulls, repeated and tied turns, conversations left without turns."""
    monkeypatch.setattr(conversation_trie, "SLICE", 8)
    rows = [(conv, turn, "user", f"turn {turn}") for conv in (100, 101, 102, 103, 117, 260) for turn in range(4)]
    rows += [(7, i // 2, "user", f"long talk {i}") for i in range(40)] + [(8, i // 2, "user", f"long talk {i}") for i in range(30)]
    rows += [(3, None, None, None), (3, 0, None, ""), (3, 0, None, ""), (None, 1, "user", "lost"), (25, 0, "user", "x"), (40, 1, "user", " y\tz "), (41, 5, "bot", "")]
    rows += [(conv, 0, "user", "hello") for conv in range(61, 80)]
    turns = spark.createDataFrame([(*row, "other") for row in rows], SCHEMA).repartition(5)
    assert tree_of(turns) == plain_tree(rows)


def test_no_conversations_have_no_tree(spark):
    assert tree_of(spark.createDataFrame([], SCHEMA)) == {}


def test_subtree_totals_of_chains_stars_and_forests(spark):
    parents = {0: None, **{i: i - 1 for i in range(1, 60)}, **{i: 30 for i in range(60, 90)}, 90: None, 91: None, **{i: (i - 92) // 2 + 91 for i in range(93, 120)}, 92: 91}
    value = {node: node if node % 7 else None for node in parents}
    expected = {node: [value[node] or 0, 1] for node in parents}
    for node in parents:
        above = parents[node]
        while above is not None:
            expected[above][0] += value[node] or 0
            expected[above][1] += 1
            above = parents[above]
    nodes = spark.createDataFrame([(node, parents[node], value[node], 1) for node in parents], "node long, parent long, weight long, size long")
    found = tree_totals.subtree_totals(nodes, ["weight", "size"]).collect()
    assert len(found) == len(parents)
    assert {row.node: [row.weight, row["size"]] for row in found} == expected
