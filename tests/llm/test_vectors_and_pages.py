import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shipmart.llm import inner_product_join, neighbour_forest, url_rules, web_archive
from shipmart.llm.loser_tree import merge_runs

VECTORS = "vec_id long, embedding array<float>, v string, block int"


def vector_rows():
    """Random vectors with repeated, null, zero, short and non-finite ones among them."""
    values = np.random.default_rng(8).normal(size=(600, 8)).astype(np.float32)
    values[200:330] = values[100]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [(600, None), (650, [0.0] * 8), (700, [float("nan")] * 8), (750, [1.0, None] * 4), (800, [1.0]), (850, []), (None, [1.0] * 8), (7, values[7].tolist())]
    return rows


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], VECTORS)


def plain_best(scores, ids, queries):
    out = set()
    for q, row in zip(queries, scores):
        order = [i for i in np.lexsort((ids, -row)) if ids[i] != q][:5]
        out |= {(int(q), k + 1, int(ids[i])) for k, i in enumerate(order)}
    return out


@pytest.mark.parametrize("block_rows", [150, 7])
def test_highest_products_equal_plain_search(spark, block_rows):
    got = inner_product_join.highest_products(table(spark, vector_rows()), block_rows=block_rows).collect()
    ids = np.array([*range(600), 650])
    data = np.floor(256 * np.array([dict(vector_rows()[:-1])[i] for i in ids], np.float64)).astype(np.int64)
    asked = np.flatnonzero(ids % 50 == 0)
    scores = data[asked] @ data.T
    assert {(r.query_id, r["rank"], r.vec_id) for r in got} == plain_best(scores, ids, ids[asked])
    assert all(r.score == data[list(ids).index(r.query_id)] @ data[list(ids).index(r.vec_id)] for r in got)
    assert inner_product_join.highest_products(table(spark, [])).count() == 0


def test_far_groups_are_left_out_and_near_ones_are_not():
    random = np.random.default_rng(3)
    centres = np.eye(6) * 1000
    data = np.round(np.repeat(centres, 50, 0) + random.normal(0, 20, (300, 6)))
    pivots = inner_product_join.Pivots(data[::50], (data ** 2).sum(1).max())
    away, asked = pivots.to_data(data), pivots.to_queries(data)
    own, group = away.argmin(1), asked.argmin(1)
    radius, reach = (np.array([d.min(1)[g == p].max(initial=-1) for p in range(6)]) for d, g in ((away, own), (asked, group)))
    matter = inner_product_join.groups_that_matter(pivots, radius, reach, np.sort(away, 0)[5])
    best = np.argsort(-(data @ data.T), axis=1)[:, :6]
    assert matter[group[:, None], own[best]].all() and matter.sum() < 36


def test_products_beyond_a_float_are_exact():
    big = np.array([[2 ** 40 + 1, 3]])
    assert inner_products_of(big, np.array([[2 ** 15 + 1, 5]])) == (2 ** 40 + 1) * (2 ** 15 + 1) + 15


def inner_products_of(a, b):
    return int(inner_product_join.inner_products(a, b)[0, 0])


def test_forest_finds_most_neighbours(spark):
    got = neighbour_forest.nearest_neighbours(table(spark, vector_rows()), leaf_rows=50, opened=40).collect()
    ids = np.arange(600)
    data = np.array([v for _, v in vector_rows()[:600]], np.float64)
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    true = plain_best(np.round(data[::50] @ data.T, 12), ids, ids[::50])
    assert len(got) == 60 and len({(q, v) for q, _, v in true} & {(r.query_id, r.vec_id) for r in got}) >= 54
    for few in ([], [(0, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [2.0, 1.0])]):
        assert neighbour_forest.nearest_neighbours(table(spark, few)).count() == 0


def test_forest_finds_neighbours_however_small_the_opened_share(spark):
    data = np.random.default_rng(10).normal(size=(3000, 16))
    got = neighbour_forest.nearest_neighbours(table(spark, [(i, v.tolist()) for i, v in enumerate(data)]), leaf_rows=20, opened=12).collect()
    data = data.astype(np.float32).astype(np.float64)
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    ids = np.arange(3000)
    true = plain_best(data[::50] @ data.T, ids, ids[::50])
    assert len(got) == 300 and len({(q, v) for q, _, v in true} & {(r.query_id, r.vec_id) for r in got}) >= 270


def test_runs_merge_in_order():
    chosen = random.Random(9)
    for n in (0, 1, 2, 3, 7, 16):
        runs = [sorted(chosen.choices(range(50), k=chosen.randint(0, 20))) for _ in range(n)]
        assert list(merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_archives_give_back_every_page(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "RANGE_CAPTURES", 5)
    long = "<p>WARC/1.1\r\n\r\n" * 40
    rows = [(3, "http://b.example.com/x", long), (1, "http://a.example.com/", long), (2, None, long), (4, "https://a.example.com/é\n", "短"), (5, "no scheme", "短"),
            (6, "http://c.example.org", None), (7, "http://c.example.org", ""), (8, "http://d.example.org/", "z" * 500_000), (8, "http://d.example.org/", "z" * 500_000), (None, "x", long)]
    pages = spark.createDataFrame([(i, u, h, "x", 1) for i, u, h in rows], "page_id long, url string, html string, digest string, size int")
    got = web_archive.archive_pages(pages).collect()
    want = [(i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(), *(("revisit", 1) if h == long and i != 1 else ("response", None))) for i, _, h in rows]
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=str) == sorted(want, key=str)
    assert [r.url_key for r in got] == sorted(r.url_key for r in got)
    assert web_archive.archive_pages(pages.limit(0)).count() == 0


def test_longest_rule_decides(spark):
    urls = ["http://Example.ORG/en/12?x", "http://a.example.org/es/1", "http://b.org", "http://b.org/", "https://x.com/fr/a", "https://x.com/de/#f", "http://notexample.org/es/", "http://x.net/fr/", "com/de/", "", None]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, key string")
    got = [tuple(r)[1:] for r in sorted(url_rules.judge_urls(pages, url_rules.default_rules(spark)).collect())]
    assert got == [("example.org", "/en/12", "example.org/en/1", "block"), ("a.example.org", "/es/1", "example.org/es/", "block"), ("b.org", "", None, "allow"),
                   ("b.org", "/", "org/", "allow"), ("x.com", "/fr/a", "com/fr/", "allow"), ("x.com", "/de/", "com/de/", "block"), ("notexample.org", "/es/", "org/", "allow"),
                   ("x.net", "/fr/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow")]
    assert url_rules.judge_urls(pages.limit(0), url_rules.default_rules(spark)).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    listed = spark.range(0, 3000, 7).selectExpr("concat('k', id) AS key")
    cascade = url_rules.build_cascade(listed, spark.range(3000).selectExpr("concat('k', id) AS key"))
    assert all((f"k{i}" in cascade) == (i % 7 == 0) for i in range(3000)) and len(cascade.levels) > 1


def test_each_address_has_its_history(spark):
    rows = [(i, f"https://shop.example/{i % 3}", f"<p>{i}</p>", f"20{10 + 7 * i % 30}-01-01T00:00:00Z" if i else None) for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, seen string").repartition(4)
    got = [(r.url, r.captured_at, r.page_id) for r in web_archive.archive_pages(pages, captured_at=F.col("seen")).collect()]
    assert got == sorted((url, seen or web_archive.CAPTURED_AT, i) for i, url, _, seen in rows)


def test_archives_of_large_pages_hold_fewer(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "FILE_RECORDS", 8)
    monkeypatch.setattr(web_archive, "FILE_BYTES", 8000)
    sizes = [0, 1, 999, 1000, 1001, 2000, 2001, 4000, 4001, 8000, 8001, 50_000] * 3
    rows = [(i, f"http://a.example/{i}", chr(97 + i % 26) * n if n else None) for i, n in enumerate(sizes)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    monkeypatch.setattr(web_archive, "LEAST_SHARED_BYTES", 1 << 30)
    got = web_archive.archive_pages(pages, str(tmp_path / "archives")).groupBy("file").agg(F.sum("payload_bytes").alias("bytes"), F.collect_list("page_id").alias("ids")).collect()
    assert sorted(i for r in got for i in r.ids) == list(range(len(sizes)))
    assert all(r.bytes <= 8000 or len(r.ids) == 1 for r in got)
