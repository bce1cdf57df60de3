"""Approximate nearest neighbours by cosine, with a forest of random-projection trees.

The trees are grown on a bounded sample and then hold every vector. Each split
lies between two random vectors of its node, at the median, so leaves fill evenly.
A query walks all trees through one priority queue and opens the leaves that lie
closest to it, in whatever tree they are; what it finds there is ranked by exact
cosine.

How large a share of the table must be opened depends on its size and on how its
vectors lie. So some queries are first compared with all rows, and the leaves are
made larger until those that a query opens hold nearly all true neighbours.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmart.llm.storage import steady_sample, store
from shipmart.llm.vectors import BLOCK_ROWS, answers, best_rows, few_of_each, is_query, matrix, usable_vectors

#: Vectors that the trees are grown on, those with the smallest hashes of their ids.
SAMPLE_ROWS = 20_000
TREES = 8
#: Rows of a leaf, unless too few neighbours are found that way.
LEAF_ROWS = 1_000
#: Leaves that a query opens, over all trees.
OPENED = 72
#: Queries that are compared with all rows, and the share of their neighbours that the opened leaves must hold.
PROBES = 200
LEAST_FOUND = 0.95
ANSWERS = "query_id long, rank int, vec_id long, score double"


@dataclass
class Tree:
    """Splits as arrays; a child below zero is leaf ``-child - 1``."""

    normals: np.ndarray
    middles: np.ndarray
    children: np.ndarray
    leaves: int

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        at = np.zeros(len(rows), np.int64) if len(self.middles) else np.full(len(rows), -1)
        while (inner := np.flatnonzero(at >= 0)).size:
            node = at[inner]
            side = (rows[inner] * self.normals[node]).sum(1) > self.middles[node]
            at[inner] = self.children[node, side.astype(int)]
        return -at - 1


def grow(sample: np.ndarray, leaf_rows: float, seed: int) -> Tree:
    """Split the sample until no node has more than ``leaf_rows`` vectors."""
    random, normals, middles, children, leaves = np.random.default_rng(seed), [], [], [], 0

    def split(rows: np.ndarray) -> int:
        nonlocal leaves
        if len(rows) > max(leaf_rows, 1):
            for _ in range(5):
                a, b = sample[random.choice(rows, 2, replace=False)]
                sides = sample[rows] @ (a - b)
                middle = float(np.median(sides))
                if (sides > middle).any():
                    node = len(middles)
                    normals.append((a - b) / np.linalg.norm(a - b))
                    middles.append(middle / np.linalg.norm(a - b))
                    children.append([0, 0])
                    children[node] = [split(rows[sides <= middle]), split(rows[sides > middle])]
                    return node
        leaves += 1
        return -leaves

    split(np.arange(len(sample)))
    return Tree(np.array(normals).reshape(-1, sample.shape[1]), np.array(middles), np.array(children, np.int64).reshape(-1, 2), leaves)


def nearest_leaves(forest: list[Tree], query: np.ndarray, opened: int) -> list[tuple[int, int]]:
    """(tree, leaf) of the leaves with the widest margins for a query, over all trees together."""
    sides = [tree.normals @ query - tree.middles for tree in forest]
    queue = [(-np.inf, t, 0 if len(tree.middles) else -1) for t, tree in enumerate(forest)]
    found: list[tuple[int, int]] = []
    while queue and len(found) < opened:
        margin, t, node = heapq.heappop(queue)
        if node < 0:
            found.append((t, -node - 1))
            continue
        side = sides[t][node]
        for child, reach in zip(forest[t].children[node].tolist(), (-side, side)):
            heapq.heappush(queue, (max(margin, -reach), t, child))
    return found


def true_neighbours(data: DataFrame, probes: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` nearest of all rows for each of a few unit vectors: their places in ``probes``, and the neighbours."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = matrix(batch["v"]), batch["vec_id"].to_numpy()
            scores = probes @ (rows / np.linalg.norm(rows, axis=1, keepdims=True)).T
            scores[ids[:, None] == held] = -np.inf
            best = [best_rows(row, held, count) for row in scores]
            probe, near = np.repeat(np.arange(len(best)), [len(b) for b in best]), np.concatenate(best)
            yield pa.RecordBatch.from_arrays([pa.array(probe), pa.array(scores[probe, near]), batch["vec_id"].take(pa.array(near)), batch["v"].take(pa.array(near))],
                                             ["probe", "score", "vec_id", "v"])

    found = data.mapInArrow(compare, "probe long, score double, vec_id long, v array<double>").where("score > double('-infinity')")
    place = F.expr("row_number() OVER (PARTITION BY probe ORDER BY score DESC, vec_id)")
    best = found.select("probe", "v", place.alias("place")).where(F.col("place") <= count).toArrow()
    near = matrix(best["v"]) if best.num_rows else probes[:0]
    return best["probe"].to_numpy(), near / np.linalg.norm(near, axis=1, keepdims=True)


def share_found(forest: list[Tree], probes: np.ndarray, probe: np.ndarray, near: np.ndarray, opened: int) -> float:
    """The share of the neighbours ``near`` that lie in a leaf opened for their query."""
    leaves = [set(nearest_leaves(forest, q, opened)) for q in probes]
    places = np.stack([tree.leaf_of(near) for tree in forest], 1).tolist()
    return sum(any(at in leaves[p] for at in enumerate(row)) for p, row in zip(probe, places)) / max(len(near), 1)


def nearest_neighbours(table: DataFrame, count: int = 5, every: int = 50, trees: int = TREES, leaf_rows: int = LEAF_ROWS,
                       opened: int = OPENED, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``count`` nearest found for each row of ``table`` (vec_id, embedding) whose id is divisible by ``every``.

    Leaves hold ``leaf_rows`` rows, or more if a query's ``opened`` leaves would
    else miss too many neighbours.

    (query_id, rank, vec_id, score), score being the cosine in double precision
    and ties going to the smaller id. Null, empty and zero vectors and those with
    null or non-finite components take no part; repeated rows count once. An
    empty table gives no rows. Other columns are ignored.
    """
    spark = table.sparkSession
    norm = F.expr("sqrt(aggregate(v, 0D, (s, x) -> s + x * x))")
    rows = store(usable_vectors(table, "x").where(norm > 0).distinct(), "vectors")
    data = few_of_each(rows, count + 1)
    total = rows.count()
    sample = steady_sample(rows, total, sample_rows, "vec_id").toArrow()
    if not total:
        return spark.createDataFrame([], ANSWERS)
    points = matrix(sample["v"])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    share = len(points) / total
    queries = rows.where(is_query(every))
    distinct = queries.groupBy("v").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "v")
    tried = steady_sample(distinct, distinct.count(), PROBES, "vec_id").toArrow()
    if not tried.num_rows:
        return spark.createDataFrame([], ANSWERS)
    probes = matrix(tried["v"])
    probes /= np.linalg.norm(probes, axis=1, keepdims=True)
    probe, near = true_neighbours(data, probes, tried["vec_id"].to_numpy(), count)
    leaf_rows = max(leaf_rows, 8 / share)  # the sample can't be split further
    forest = [grow(points, leaf_rows * share, seed) for seed in range(trees)]
    while any(len(tree.middles) for tree in forest) and share_found(forest, probes, probe, near, opened) < LEAST_FOUND:
        leaf_rows *= 2
        forest = [grow(points, leaf_rows * share, seed) for seed in range(trees)]
    blocks = math.ceil(min(leaf_rows, total) / BLOCK_ROWS)  # large leaves are dealt out in blocks
    schema = "tree int, leaf int, block int, vec_id long, v array<double>"

    def emit(batch: pa.RecordBatch, row: np.ndarray, tree: np.ndarray, leaf: np.ndarray, block: np.ndarray) -> pa.RecordBatch:
        taken = pa.array(row)
        return pa.RecordBatch.from_arrays([*(pa.array(x.astype(np.int32)) for x in (tree, leaf, block)), batch["vec_id"].take(taken), batch["v"].take(taken)],
                                          ["tree", "leaf", "block", "vec_id", "v"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch["v"])
            points /= np.linalg.norm(points, axis=1, keepdims=True)
            row = np.arange(len(points))
            for t, tree in enumerate(forest):
                yield emit(batch, row, np.full(len(row), t), tree.leaf_of(points), batch["vec_id"].to_numpy() % blocks)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch["v"])
            points /= np.linalg.norm(points, axis=1, keepdims=True)
            wanted = [(row, t, leaf, b) for row, q in enumerate(points) for t, leaf in nearest_leaves(forest, q, opened) for b in range(blocks)]
            yield emit(batch, *np.array(wanted, np.int64).reshape(-1, 4).T)

    def rank(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = [(0, 0, 0.0)][:0]
        if asked.num_rows and held.num_rows:
            vectors, ids = matrix(held["v"]), held["vec_id"].to_numpy()
            lengths = np.sqrt((vectors * vectors).sum(1))
            for query, q in zip(asked["vec_id"].to_pylist(), matrix(asked["v"])):
                scores = (vectors * q).sum(1) / (lengths * np.sqrt((q * q).sum()))
                out += [(query, int(ids[i]), float(scores[i])) for i in best_rows(scores, ids, count + 1)]
        return pa.table(dict(zip(("asked", "vec_id", "score"), map(list, zip(*out)))) if out else {"asked": [], "vec_id": [], "score": []},
                        pa.schema([("asked", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    keys = ["tree", "leaf", "block"]
    found = (distinct.mapInArrow(ask, schema).groupBy(*keys).cogroup(data.mapInArrow(index, schema).groupBy(*keys))
             .applyInArrow(rank, "asked long, vec_id long, score double"))
    return answers(queries, found, count)
