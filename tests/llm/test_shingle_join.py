import random
import re

import pytest

from shipmart.llm import shingle_join
from tests.llm.texts import documents, odd_texts, words


def plain_set(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


def plain_groups(rows):
    """Smallest reachable id for each row, by comparing all pairs of sets."""
    sets = [plain_set(t) for _, t in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and root[i] != root[j]:
                old, new = sorted((root[i], root[j]), reverse=True)
                root = [new if r == old else r for r in root]
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    return sorted(((i, len(s), least[r] if s else i) for (i, _), s, r in zip(rows, sets, root)), key=str)


def edited(base, chosen, edits):
    found = base.split()
    for _ in range(edits):
        found[chosen.randrange(len(found))] = f"new{chosen.randrange(10 ** 6)}"
    return " ".join(found)


def texts():
    """Invented texts around the threshold: edited copies, chains of edits, shared passages, short texts, and all odd ones."""
    chosen, rows = random.Random(11), [(i, t) for i, t in odd_texts()]
    bases = [words(200 + i, n) for i, n in enumerate((8, 30, 60, 200, 400))]
    for base in bases:
        rows += [(100 + len(rows), edited(base, chosen, chosen.randint(0, 1 + len(base.split()) // 25))) for _ in range(25)]
    step = bases[3]
    for _ in range(15):
        step = edited(step, chosen, 3)
        rows.append((100 + len(rows), step))
    rows += [(100 + len(rows), f"{words(300 + i, 20)} {bases[2]} {words(400 + i, 20)}") for i in range(30)]
    return rows + [(100 + len(rows) + i, t) for i, t in enumerate(("One two", "one  TWO", "one two three", "x", "X", "x x x x x x x", "x x x x x"))]


@pytest.mark.parametrize("small", [False, True])
def test_groups_equal_all_pairs(spark, monkeypatch, small):
    rows = texts()
    if small:
        monkeypatch.setattr(shingle_join, "COUNTED", 2000)
        links = shingle_join.set_links
        monkeypatch.setattr(shingle_join, "set_links", lambda *a: links(*a, group_sets=3, block_sets=4))
    want = plain_groups(rows)
    assert len({c for _, _, c in want}) < len(want) - 60
    assert sorted(map(tuple, shingle_join.near_duplicates(documents(spark, rows)).collect()), key=str) == want


def test_empty_table(spark):
    assert shingle_join.near_duplicates(documents(spark, [])).count() == 0
