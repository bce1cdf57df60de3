import re

import numpy as np
import xxhash

from shipmart.llm import simhash
from shipmart.llm.components import connected_components
from tests.llm.texts import documents, odd_texts, words


def plain_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def plain_groups(rows):
    """Smallest reachable id for each row, by comparing all pairs."""
    prints, root = [plain_fingerprint(t) for _, t in rows], list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i in range(len(rows)):
            for j in range(i):
                if root[i] != root[j] and (prints[i] ^ prints[j]).bit_count() <= 4:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    return sorted(((rows[i][0], f"{prints[i]:016x}", least[root[i]]) for i in range(len(rows))), key=str)


def test_groups_equal_all_pairs(spark):
    got = simhash.near_duplicates(documents(spark)).collect()
    assert sorted(map(tuple, got), key=str) == plain_groups(odd_texts())


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
    assert simhash.keep_one_of_each(documents(spark, [])).count() == 0


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    groups = {i: c for i, _, c in plain_groups(odd_texts()) if i is not None}
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([*((i, dict(odd_texts())[i]) for i in groups if groups[i] == i), (None, words(8, 50))], key=str)


def test_texts_with_one_id_are_judged_apart(spark):
    texts = [words(60 + i, 40) for i in range(6)]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[3]), (3, texts[3]), (0, texts[4]), (None, texts[4])]
    kept = simhash.keep_one_of_each(documents(spark, rows)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(1, texts[0]), (1, texts[1]), (None, texts[2]), (3, texts[3]), (0, texts[4])], key=str)


def test_every_close_pair_shares_a_bucket():
    masks, random = simhash.covering_masks(list(range(64)), 4), np.random.default_rng(3)
    for _ in range(3000):
        flipped = sum(1 << int(b) for b in random.choice(64, 4, replace=False))
        assert any(flipped & mask == 0 for mask in masks)


def test_large_buckets_are_dealt_again(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 4)
    random = np.random.default_rng(4)
    values = sorted({int(sum(1 << int(b) for b in random.choice(60, n, replace=False))) for n in random.integers(0, 9, 150)})
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "print long"))
    root = {r.node: r.root for r in connected_components(links).collect()}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 4:
                assert root.get(a, a) == root.get(b, b)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 140)} | {201: 200}
