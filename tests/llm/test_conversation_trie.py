import hashlib
import random

import numpy as np

from shipmart.llm.centroids import subtree_sums
from shipmart.llm.conversation_trie import number_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, x long, piece string, place int"


def plain_trie(rows, ids):
    """Every prefix of every conversation in a dictionary."""
    talks = {i: [(r or "", t or "") for _, _, r, t in sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in rows if c == i))] for i in ids}
    members = {}
    for i, turns in sorted(talks.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in members)]
        ends = ",".join(str(i) for i in convs if len(talks[i]) == len(node))
        out.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), sum(len(m) == len(node) + 1 and m[:len(node)] == node for m in members),
                    len(leaves), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def talks():
    """Invented turns: branching conversations, copies, one long one, null and repeated turns."""
    chosen = random.Random(3)
    rows = []
    for i in range(40):
        for t in range(chosen.randint(1, 6)):
            rows.append((i, t, chosen.choice(["user", "assistant"]), chosen.choice(["a", "bb", "ünï 你好"])))
    rows += [(50 + i, t, "user", f"same {t}") for i in range(9) for t in range(4)] + [(70, t, "user", f"same {t}") for t in range(60)]
    rows += [(80, None, None, "late"), (80, 3, "user", None), (80, 3, "user", "tie"), (80, 3, "user", "tie"), (81, None, "", "late"), (None, 1, "user", "no id")]
    return rows


def table(spark, rows):
    return spark.createDataFrame([(*r, 5, "p", 9) for r in rows], SCHEMA).repartition(3)


def test_trie_equals_all_prefixes(spark):
    rows = talks()
    ids = sorted({r[0] for r in rows if r[0] is not None})
    want = plain_trie(rows, ids)
    for sizes in ({}, {"block_turns": 3, "piece_nodes": 5}):
        got = prefix_trie(number_turns(table(spark, rows)), **sizes).collect()
        assert sorted(map(tuple, got), key=str) == want


def test_conversations_without_turns(spark):
    rows = [(2, 1, "user", "hello"), (3, 1, "user", "hello")]
    turns = number_turns(table(spark, rows))
    ids = spark.createDataFrame([(1,), (2,), (3,), (None,)], "conv_id long")
    assert sorted(map(tuple, prefix_trie(turns, ids).collect()), key=str) == plain_trie(rows, [1, 2, 3])
    assert sorted(map(tuple, prefix_trie(turns.limit(0), ids).collect()), key=str) == plain_trie([], [1, 2, 3])
    assert prefix_trie(turns.limit(0)).count() == 0


def test_turns_are_numbered_across_ranges(spark):
    rows = [(1, 500 - i, "user", "x") for i in range(500)] + [(2, 1, "user", "y")]
    got = number_turns(table(spark, rows).repartition(8)).orderBy("conv_id", "place").collect()
    assert [r.place for r in got] == [*range(1, 501), 1]


def test_subtree_sums_of_random_forests():
    chosen = np.random.default_rng(2)
    for n, reach in ((1, 1), (40, 2), (300, 3), (300, 300)):
        parent = np.array([-1 if i == 0 or chosen.random() < 0.02 else max(0, i - chosen.integers(1, reach + 1)) for i in range(n)])
        values, want = chosen.integers(0, 9, (n, 2)), np.zeros((n, 3), np.int64)
        want += np.c_[values, np.ones(n, np.int64)]
        for i in reversed(range(n)):
            if parent[i] >= 0:
                want[parent[i]] += want[i]
        assert (subtree_sums(parent, want[:, 2], values) == want[:, :2]).all()
