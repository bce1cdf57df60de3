"""Exact search for the highest integer inner products, as a nearest-neighbour join over pivots.

With one more coordinate that brings every data vector to the same length, the
highest inner product becomes the smallest distance, so distance bounds hold.
Data and queries are grouped around the same pivots. Each group is summarised by
its radius, and each pivot by its few nearest data rows; the triangle inequality
then tells which data groups can hold answers for a group of queries. Data rows
are sent once, to their own group. Queries, far fewer than the data, are copied to
the groups that may matter to them, and each group is solved on its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmart.llm.storage import steady_sample, store
from shipmart.llm.vectors import BLOCK_ROWS, answers, best_rows, few_of_each, is_query, matrix, usable_vectors

#: The most pivots there may be; larger groups are solved in several blocks.
MOST_PIVOTS = 1024
_LONG = (1 << 63) - 1


def inner_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Exact integer inner products; sums beyond a long are held at its ends."""
    size = float(np.abs(queries).max(initial=0)) * float(np.abs(data).max(initial=0)) * queries.shape[1]
    if size < 2 ** 53:
        return (queries.astype(np.float64) @ data.T.astype(np.float64)).astype(np.int64)
    return np.clip(queries.astype(object) @ data.T.astype(object), -_LONG, _LONG).astype(np.int64)


class Pivots:
    """Distances from some data vectors, all of them brought to the length of the longest one."""

    def __init__(self, vectors: np.ndarray, square: float):
        self.vectors, self.square = vectors, square
        self.beyond = self._beyond(vectors)

    def _beyond(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.square - (vectors ** 2).sum(1), 0))

    def to_data(self, vectors: np.ndarray) -> np.ndarray:
        same = vectors @ self.vectors.T + np.outer(self._beyond(vectors), self.beyond)
        return np.sqrt(np.maximum(2 * (self.square - same), 0))

    def to_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Queries keep their length: the added coordinate is zero, so that it changes no inner product."""
        return np.sqrt(np.maximum(self.square + (vectors ** 2).sum(1)[:, None] - 2 * (vectors @ self.vectors.T), 0))


def groups_that_matter(pivots: Pivots, data_radius: np.ndarray, query_radius: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Which data groups (columns) can hold answers for each group of queries (rows).

    ``near`` is how far from each pivot enough data rows lie for a whole answer. A
    radius below zero marks a group without rows.
    """
    slack = 1e-3 + 1e-6 * math.sqrt(pivots.square)
    least = pivots.to_data(pivots.vectors) - query_radius[:, None] - data_radius
    return (least <= (query_radius + near)[:, None] * (1 + 1e-9) + slack) & (query_radius[:, None] >= 0) & (data_radius >= 0)


def _solve(most: int):
    """Read each block's data rows, then compare its queries with them as they come."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, vectors, ids = None, [], None, None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("pivot", "share", "asked")])
            cuts = [0, *(np.flatnonzero((np.diff(keys) != 0).any(0)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                rows, (pivot, share, asked) = batch.slice(start, end - start), keys[:, start].tolist()
                if (pivot, share) != now:
                    now, held, vectors = (pivot, share), [], None
                if not asked:
                    held.append((matrix(rows["v"], np.int64), rows["vec_id"].to_numpy()))
                elif held:
                    if vectors is None:
                        vectors, ids = (np.concatenate(x) for x in zip(*held))
                    wanted, names, out = matrix(rows["v"], np.int64), rows["vec_id"].to_pylist(), []
                    for at in range(0, len(wanted), 256):
                        for query, scores in zip(names[at:], inner_products(wanted[at:at + 256], vectors)):
                            out += [(query, int(ids[i]), int(scores[i])) for i in best_rows(scores, ids, most)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["asked", "vec_id", "score"])

    return run


def highest_products(table: DataFrame, count: int = 5, every: int = 50, scale: int = 256, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``count`` highest inner products for each row of ``table`` (vec_id, embedding) whose id is divisible by ``every``.

    Components are scaled and rounded down to integers first. (query_id, rank,
    vec_id, score), ties to the smaller id. Null and empty vectors and those with
    null or non-finite components take no part; repeated rows count once. An empty
    table gives no rows. Other columns are ignored.
    """
    spark = table.sparkSession
    rows = store(usable_vectors(table, f"floor({scale}D * x)").distinct(), "vectors")
    data = store(few_of_each(rows, count + 1), "vectors")
    queries = rows.where(is_query(every))
    distinct = store(queries.groupBy("v").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "v"), "queries")
    total, square = data.agg(F.count("*"), F.max(F.expr("aggregate(v, 0D, (s, x) -> s + double(x) * x)"))).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    wanted = min(MOST_PIVOTS, math.ceil(total / block_rows))
    pivots = Pivots(matrix(steady_sample(data, total, wanted, "vec_id").toArrow()["v"]), square)
    places = np.arange(len(pivots.vectors), dtype=np.int32)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, held, radius = np.zeros((0, len(places))), np.zeros(len(places), np.int64), np.full(len(places), -1.0)
        for batch in batches:
            away = pivots.to_data(matrix(batch["v"]))
            near = np.sort(np.concatenate([near, away]), axis=0)[:count + 1]
            held += np.bincount(away.argmin(1), minlength=len(places))
            np.maximum.at(radius, away.argmin(1), away.min(1))
        yield pa.RecordBatch.from_pydict({"pivot": places, "held": held, "radius": radius, "near": pa.array(list(near.T), pa.list_(pa.float64()))})

    def query_radius(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        radius = np.full(len(places), -1.0)
        for batch in batches:
            away = pivots.to_queries(matrix(batch["v"]))
            np.maximum.at(radius, away.argmin(1), away.min(1))
        yield pa.RecordBatch.from_pydict({"pivot": places, "radius": radius})

    nearest = F.expr(f"slice(array_sort(flatten(collect_list(near))), 1, {count + 1})").alias("near")
    groups = (data.mapInArrow(summarise, "pivot int, held long, radius double, near array<double>").groupBy("pivot")
              .agg(F.sum("held").alias("held"), F.max("radius").alias("radius"), nearest).orderBy("pivot").collect())
    asked = distinct.mapInArrow(query_radius, "pivot int, radius double").groupBy("pivot").agg(F.max("radius").alias("radius")).orderBy("pivot").collect()
    if not asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    enough = np.array([g.near[count] if len(g.near) > count else math.inf for g in groups])
    matter = groups_that_matter(pivots, np.array([g.radius for g in groups]), np.array([a.radius for a in asked]), enough)
    shares = np.array([max(1, math.ceil(g.held / block_rows)) for g in groups])
    schema = "pivot int, share int, asked boolean, vec_id long, v array<long>"

    def emit(batch: pa.RecordBatch, row: np.ndarray, pivot: np.ndarray, share: np.ndarray, asked: bool) -> pa.RecordBatch:
        taken = pa.array(row)
        return pa.RecordBatch.from_arrays([pa.array(pivot.astype(np.int32)), pa.array(share.astype(np.int32)), pa.array(np.full(len(row), asked)),
                                           batch["vec_id"].take(taken), batch["v"].take(taken)], ["pivot", "share", "asked", "vec_id", "v"])

    def send_data(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot = pivots.to_data(matrix(batch["v"])).argmin(1)
            mixed = (batch["vec_id"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            yield emit(batch, np.arange(len(pivot)), pivot, mixed.astype(np.int64) % shares[pivot], False)

    def send_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            needed = matter[pivots.to_queries(matrix(batch["v"])).argmin(1)]
            for pivot in np.flatnonzero(needed.any(0)):
                row = np.flatnonzero(needed[:, pivot])
                for share in range(shares[pivot]):
                    yield emit(batch, row, np.full(len(row), pivot), np.full(len(row), share), True)

    sent = data.mapInArrow(send_data, schema).unionByName(distinct.mapInArrow(send_queries, schema))
    found = (sent.repartition("pivot", "share").sortWithinPartitions("pivot", "share", "asked")
             .mapInArrow(_solve(count + 1), "asked long, vec_id long, score long"))
    return answers(queries, found, count)
