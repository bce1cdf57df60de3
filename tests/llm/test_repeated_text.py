import hashlib
from collections import Counter

import numpy as np
import pytest

from shipmart.llm import repeated_text
from shipmart.llm.suffix_sort import suffix_order
from tests.llm.texts import documents, odd_texts


def plain_report(rows, window):
    texts = [(t or "").encode() for _, t in rows]
    starts = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
    out = []
    for (doc_id, _), text in zip(rows, texts):
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - window + 1):
            if starts[text[i:i + window]] > 1:
                gone[i:i + window] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((doc_id, len(text), int(gone.sum()), int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("sort_rows", [10_000, 3])
def test_report_equals_plain_search(spark, monkeypatch, sort_rows):
    monkeypatch.setattr(repeated_text.repeated_starts, "__defaults__", (200, sort_rows))
    got = repeated_text.repeated_text_report(documents(spark)).collect()
    assert sorted(map(tuple, got), key=str) == plain_report(odd_texts(), 200)


def test_rows_that_occur_very_often(spark):
    """More copies of one row than a sort may hold, beside texts that share only a part of it."""
    random = np.random.default_rng(11)
    words = ["".join(map(chr, random.integers(97, 123, 300))) for _ in range(4)]
    rows = [(1, words[0] + words[1])] * 12 + [(2, words[2] + words[0]), (3, words[1] + words[3]), (4, words[3][:250] + words[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    starts = repeated_text.repeated_starts
    saved = starts.__defaults__
    starts.__defaults__ = (200, 5)
    try:
        got = repeated_text.repeated_text_report(docs).collect()
    finally:
        starts.__defaults__ = saved
    assert sorted(map(tuple, got), key=str) == plain_report(rows, 200)


def test_removal_keeps_rows_and_columns(spark):
    docs = documents(spark)
    got = repeated_text.remove_repeated_text(docs)
    assert got.dtypes == docs.dtypes
    texts = {r.doc_id: r for r in got.collect() if r.doc_id is not None}
    assert len(texts) == len({i for i, _ in odd_texts() if i is not None})
    assert texts[21].text == "" and texts[21].n_chars == 0 and texts[30].text is None and texts[2].text == dict(odd_texts())[2]


def test_empty_table(spark):
    assert repeated_text.repeated_text_report(documents(spark, [])).count() == 0


def test_suffix_order_equals_sorted_bytes():
    random = np.random.default_rng(5)
    data = random.integers(0, 2, 600).astype(np.uint8)
    starts, groups = random.integers(0, 500, 200), np.sort(random.integers(0, 5, 200))
    lengths = random.integers(0, 100, 200)
    order, shared = suffix_order(data, starts, lengths, groups)
    cut = [bytes(data[s:s + n]) for s, n in zip(starts, lengths)]
    assert [(groups[i], cut[i]) for i in order] == sorted((g, c) for g, c in zip(groups, cut))
    for i in range(1, 200):
        a, b = cut[order[i - 1]], cut[order[i]]
        common = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert shared[i] == (common if groups[order[i - 1]] == groups[order[i]] else -1)
