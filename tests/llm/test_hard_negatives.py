import numpy as np

from shipmart.llm.hard_negatives import Columns, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, v string, block int, part int"


def vector_rows():
    """Clustered random vectors, with repeated, null, short and non-finite ones and null labels among them."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 20))
    values = (centres[random.integers(0, 6, 500)] + random.normal(size=(500, 20))).astype(np.float32)
    values[100:140] = values[0]
    values[200] = 0
    rows = [(i, v.tolist(), int(l)) for i, (v, l) in enumerate(zip(values, random.integers(0, 4, 500)))]
    rows[7] = (7, rows[7][1], None)
    return rows + [(500, None, 1), (510, [float("inf")] * 20, 1), (520, [None] * 20, 1), (530, [1.0], 1), (540, [], 1), (None, [1.0] * 20, 1), rows[3]]


def plain_negatives(rows, every):
    """Every anchor compared with every row."""
    good = {i: (np.floor(256 * np.array(v, np.float64)).astype(np.int64), l) for i, v, l in rows
            if i is not None and l is not None and v and len(v) == 20 and None not in v and np.isfinite(v).all()}
    out = []
    for a in (i for i in good if i % every == 0):
        scores = sorted((-int(good[a][0] @ v), i, l == good[a][1]) for i, (v, l) in good.items() if i != a)
        for top, positive, _ in [s for s in scores if s[2]][:5]:
            near = [(-s, i) for s, i, same in scores if not same and -80 * top <= -100 * s <= -100 * top]
            out += [(a, positive, k + 1, i, -top, s) for k, (s, i) in enumerate(near[:5])]
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)


def test_negatives_equal_plain_search(spark):
    want = plain_negatives(vector_rows(), 10)
    assert len(want) > 300
    for block_rows in (64, 8192):
        assert sorted(map(tuple, hard_negatives(table(spark, vector_rows()), every=10, block_rows=block_rows).collect())) == want


def test_tables_without_negatives(spark):
    for few in ([], [(0, [1.0, 2.0], 1)], [(0, [1.0, 2.0], 1), (1, [1.0, 2.0], 1)], [(0, [1.0, 2.0], 1), (1, [1.0, 2.0], 2)]):
        assert hard_negatives(table(spark, few)).count() == 0


def test_scan_strikes_off_no_row_that_matters():
    random = np.random.default_rng(6)
    for size in (3, 2 ** 30):
        vectors = random.integers(-size, size + 1, (300, 24))
        for anchor in vectors[:20]:
            scores = vectors.astype(object) @ anchor.astype(object)
            alive, found = Columns(vectors, size).scan(anchor, np.arange(300), 5)
            assert {int(i) for i in np.argsort(-scores)[:5]} <= {int(i) for i in alive} or sorted(-scores)[4] == sorted(-scores)[5]
            top = int(max(scores))
            alive, _ = Columns(vectors, size).scan(anchor, np.arange(300), None, top // 3, top // 2)
            assert set(alive) == {i for i, s in enumerate(scores) if top // 3 <= s <= top // 2}
            assert len(found) >= 5
