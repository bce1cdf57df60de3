"""Hard negatives for contrastive training, found by scanning vectors one dimension at a time.

A block of vectors is held as columns, one per dimension. An anchor reads them in
descending order of its own components, so its score is known roughly after a few.
What the unread dimensions can add at least and at most follows from the extremes
of each column. Rows that can no longer reach the wanted scores are struck off, and
only the few that are left are scored to the end.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmart.llm.storage import store
from shipmart.llm.vectors import best_rows, is_query, matrix, usable_vectors

#: Vectors and anchors that one search task holds.
BLOCK_ROWS = 8192
#: Dimensions read between two looks at the candidates.
STEP = 8


class Columns:
    """Integer vectors stored by dimension, with the extremes of each."""

    def __init__(self, vectors: np.ndarray, reach: int):
        exact = float(np.abs(vectors).max(initial=0)) * reach * vectors.shape[1] < 2 ** 53
        self.kind = np.float64 if exact else object
        self.values = np.ascontiguousarray(vectors.T.astype(self.kind))
        self.low, self.high = (self.values.min(1), self.values.max(1)) if len(vectors) else (None, None)

    def scan(self, anchor: np.ndarray, alive: np.ndarray, count: int | None, least: float = -math.inf, most: float = math.inf) -> tuple[np.ndarray, np.ndarray]:
        """Candidates among the rows ``alive`` with their inner products, all that can matter included.

        What matters is a score from ``least`` to ``most`` and, with ``count``, to
        be among that many highest.
        """
        if not len(alive):
            return alive, np.zeros(0, np.int64)
        anchor = anchor.astype(self.kind)
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.low, anchor * self.high])[:, order], axis=0)
        rest = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1), self.kind)], axis=1)
        scores = np.zeros(len(alive), self.kind)
        for start in range(0, len(order), STEP):
            read = order[start:start + STEP]
            scores = scores + anchor[read] @ self.values[np.ix_(read, alive)]
            under, over = rest[:, min(start + STEP, len(order))]
            floor = least
            if count and len(alive) > count:
                floor = max(floor, np.partition(scores, len(scores) - count)[len(scores) - count] + under)
            kept = (scores + over >= floor) & (scores + under <= most)
            alive, scores = alive[kept], scores[kept]
        return alive, np.clip(scores, -(1 << 63) + 1, (1 << 63) - 1).astype(np.int64) if self.kind is object else scores.astype(np.int64)


def _by_blocks(asked: DataFrame, rows: DataFrame, block_rows: int, solve: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Bring every part of ``asked`` together with every block of ``rows``."""
    parts, blocks = (max(1, math.ceil(df.count() / block_rows)) for df in (asked, rows))
    place = F.xxhash64("vec_id")
    asked = asked.selectExpr(*(f"{c} AS {c}" for c in asked.columns)).withColumn("part", F.pmod(place, F.lit(parts))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    rows = rows.withColumn("block", F.pmod(place, F.lit(blocks))).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")))
    return asked.groupBy("part", "block").cogroup(rows.groupBy("part", "block")).applyInArrow(solve, schema)


def _load(asked: pa.Table, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, Columns]:
    anchors, held = matrix(asked["v"], np.int64), matrix(rows["v"], np.int64)
    return anchors, rows["vec_id"].to_numpy(), rows["label"].to_numpy(), Columns(held, int(np.abs(anchors).max(initial=0)))


def _table(found: list[tuple[int, ...]], *names: str) -> pa.Table:
    columns = zip(*found) if found else ((),) * len(names)
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})


def nearest_of_label(anchors: DataFrame, rows: DataFrame, count: int, block_rows: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score) of the ``count`` best other rows of each anchor's label."""
    def solve(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[int, ...]] = []
        if asked.num_rows and held.num_rows:
            vectors, ids, labels, columns = _load(asked, held)
            for anchor, label, vector in zip(asked["vec_id"].to_pylist(), asked["label"].to_pylist(), vectors):
                alive, scores = columns.scan(vector, np.flatnonzero((labels == label) & (ids != anchor)), count)
                found += [(anchor, int(ids[alive[i]]), int(scores[i])) for i in best_rows(scores, ids[alive], count)]
        return _table(found, "anchor_id", "positive_id", "positive_score")

    found = _by_blocks(anchors, rows, block_rows, solve, "anchor_id long, positive_id long, positive_score long").distinct()
    place = F.expr("row_number() OVER (PARTITION BY anchor_id ORDER BY positive_score DESC, positive_id)")
    return found.withColumn("place", place).where(F.col("place") <= count).drop("place")


def hard_negatives(table: DataFrame, positives: int = 5, negatives: int = 5, every: int = 100, scale: int = 256, percent: int = 80,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows of other labels that score nearly as high as each anchor's best rows of its own label.

    ``table`` has vec_id, embedding and label. Anchors are the rows whose id is
    divisible by ``every``, scores are inner products of components times ``scale``
    rounded down. For each anchor and each of its ``positives`` best rows, the result
    has the ``negatives`` highest-scoring rows of another label with ``percent``
    percent to all of the positive's score: (anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score), ties to the smaller id.

    Rows with a null id, label or vector and those with null or non-finite
    components take no part, nor do vectors of an unusual length. Repeated rows count
    once, other columns are ignored, and an empty table gives no rows.
    """
    rows = store(usable_vectors(table, f"floor({scale}D * x)", F.col("label").cast("long").alias("label")).where("label IS NOT NULL").distinct(), "vectors")
    anchors = rows.where(is_query(every))
    best = store(nearest_of_label(anchors, rows, positives, block_rows), "positives")
    wanted = best.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_set("positive_score")).alias("scores"))

    def solve(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[int, ...]] = []
        if asked.num_rows and held.num_rows:
            vectors, ids, labels, columns = _load(asked, held)
            for anchor, label, tops, vector in zip(asked["vec_id"].to_pylist(), asked["label"].to_pylist(), asked["scores"].to_pylist(), vectors):
                alive, scores = columns.scan(vector, np.flatnonzero((labels != label) & (ids != anchor)), None, -(-percent * tops[0] // 100), tops[-1])
                for top in tops:
                    near = np.flatnonzero((scores >= -(-percent * top // 100)) & (scores <= top))
                    found += [(anchor, top, int(ids[alive[near[i]]]), int(scores[near[i]])) for i in best_rows(scores[near], ids[alive[near]], negatives)]
        return _table(found, "anchor_id", "positive_score", "negative_id", "negative_score")

    found = _by_blocks(anchors.join(store(wanted, "wanted"), "vec_id"), rows, block_rows, solve, "anchor_id long, positive_score long, negative_id long, negative_score long")
    rank = F.expr("row_number() OVER (PARTITION BY anchor_id, positive_score ORDER BY negative_score DESC, negative_id)")
    ranked = store(found.distinct().withColumn("rank", rank).where(F.col("rank") <= negatives), "negatives")
    return best.join(ranked, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
