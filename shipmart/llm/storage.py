"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipmart.sources.tables import checkpoint_root

#: Words of 64 bits in the bit map of ``likely_rows``, and so the most rows that are broadcast for it.
MAP_WORDS = 1 << 20


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for one run, inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return a scan of it.

    The scan doesn't depend on the plan behind ``df`` any more: a lost executor
    costs a read of these files, not a new run of what made them.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def likely_rows(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``df`` without most of the rows whose ``column`` isn't among ``keys`` (one column of the same type, nulls count).

    Put before a join of wide rows with few keys, it keeps the others out of the
    shuffle. The keys are marked by hash in a bit map of fixed size, so a few rows
    too many stay, but none that has a partner is lost.
    """
    def place(name: str) -> str:
        return f"pmod(xxhash64({name}), {64 * MAP_WORDS}L)"

    key = keys.columns[0]
    marks = keys.select(F.expr(place(key)).alias("_place")).groupBy(F.expr("_place DIV 64").alias("_word"))
    marks = store(marks.agg(F.expr("bit_or(shiftleft(1L, CAST(_place % 64 AS INT)))").alias("_marks")), "marks")
    placed = df.withColumn("_word", F.expr(f"{place(column)} DIV 64")).join(F.broadcast(marks), "_word")
    return placed.where(f"getbit(_marks, CAST({place(column)} % 64 AS INT)) = 1").select(*df.columns)


def steady_sample(df: DataFrame, total: int, rows: int, *keys: str) -> DataFrame:
    """At most ``rows`` of the ``total`` rows, those with the smallest hashes of ``keys``.

    Reruns pick the same rows. Tasks first drop what can't be among them, so the
    driver merges little more than the sample, however many tasks there are.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(1 << 40))
    likely = df.where(place < int((1 << 40) * min(1.0, (1.2 * rows + 100) / max(total, 1))))
    return likely.orderBy(place, *keys).limit(rows)
