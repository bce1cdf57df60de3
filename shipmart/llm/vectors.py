"""Shared steps of the vector searches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipmart.llm.storage import store

#: Rows that one search task holds at a time.
BLOCK_ROWS = 20_000


def usable_vectors(table: DataFrame, convert: str, *also: str) -> DataFrame:
    """(vec_id, v) of the vectors without null or non-finite components.

    ``convert`` is the SQL that turns a component x into a number, and ``also``
    names columns to keep. Vectors of
    another length than the most common one can't be compared with the rest and
    are left out, as are rows without an id.
    """
    finite = "vec_id IS NOT NULL AND size(embedding) > 0 AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    rows = table.select(F.col("vec_id").cast("long"), F.expr("CAST(embedding AS ARRAY<DOUBLE>)").alias("embedding"), *also).where(finite)
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = sizes["size"] if sizes else 0
    return rows.where(F.size("embedding") == size).select("vec_id", F.expr(f"transform(embedding, x -> {convert})").alias("v"), *also)


def few_of_each(vectors: DataFrame, copies: int) -> DataFrame:
    """The rows with the ``copies`` smallest ids of each distinct vector.

    Equal vectors score alike and ties go to the smaller id, so no other row can
    be among the ``copies`` best of any search. Spark applies the limit before
    the shuffle too, so a very common vector doesn't gather in one task.
    """
    return vectors.select("*", F.expr("row_number() OVER (PARTITION BY v ORDER BY vec_id)").alias("copy")).where(F.col("copy") <= copies).drop("copy")


def matrix(column: pa.ChunkedArray | pa.Array, kind: type = np.float64) -> np.ndarray:
    """A list column as a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = flat.combine_chunks() if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def best_rows(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` highest scores, ties to the smaller id."""
    if len(scores) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:count]


def is_query(every: int) -> Column:
    return F.col("vec_id") % every == 0


def answers(queries: DataFrame, found: DataFrame, count: int) -> DataFrame:
    """Rank what was found for each distinct query vector and give it to all queries that share it.

    ``queries`` is (vec_id, v) and ``found`` (asked, vec_id, score), where asked is
    the smallest id with that vector and each has at least ``count`` + 1 finds if
    there are as many. A query isn't its own neighbour.
    """
    finds = found.groupBy("asked").agg(F.expr("array_sort(collect_set(struct(-score AS away, vec_id, score)))").alias("finds"))
    finds = store(finds, "finds")
    asked = queries.groupBy("v").agg(F.min("vec_id").alias("asked"))
    named = store(queries.join(store(asked, "asked"), "v").select(F.col("vec_id").alias("query_id"), "asked"), "queries")
    others = named.join(finds, "asked").select("query_id", F.expr(f"slice(filter(finds, f -> f.vec_id != query_id), 1, {count})").alias("finds"))
    ranked = others.select("query_id", F.posexplode("finds").alias("place", "find"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "find.vec_id", "find.score")
