"""Keyed upserts of streaming aggregates into a Parquet table.

A streaming aggregation in ``update`` mode emits, per micro-batch, the full
current value of every key the batch touched (the state store keeps the
running aggregates and is restored from the checkpoint after a restart). The
sink replaces those keys in a table that is partitioned by a bucket of
the key, rewriting only the buckets the batch touched:

1. rows of the touched buckets whose key was not updated are kept,
2. the updated rows are added,
3. the result is written beside the old buckets and takes their place in one step.

Because the emitted rows carry complete values, replaying a batch after a
failure writes the same buckets again: the sink is idempotent.

The cost of a micro-batch is the size of the buckets it touches. Keys that
count up, such as order ids, are bucketed in blocks of neighbours: the number of
buckets grows with the table, and recent keys touch few of them. Other keys need
a ``bucket`` expression of their own.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shipmart.sources.tables import key_bucket, read_buckets, replace_buckets

BUCKET_COLUMN = "_bucket"

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk) unless the session chose a provider."""
    current = spark.conf.get(STATE_PROVIDER_CONF, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def upsert_by_key(updates: DataFrame, path: str, keys: Sequence[str], bucket: Column | None = None) -> None:
    """Replace the rows of ``keys`` present in ``updates`` in the table at ``path``; add new keys.

    ``bucket`` gives a row's bucket from its keys, as an int; by default it
    follows the first key.
    """
    updates = updates.withColumn(BUCKET_COLUMN, key_bucket(F.col(keys[0])) if bucket is None else bucket).persist()
    current = read_buckets(updates.sparkSession, path)
    if current is None:
        merged = updates
    else:
        touched = updates.select(BUCKET_COLUMN).distinct()
        old = current.join(F.broadcast(touched), BUCKET_COLUMN, "left_semi")
        updated_keys = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys])
        same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_u_{k}")) for k in keys])
        kept = old.join(updated_keys, same_key, "left_anti")
        merged = kept.unionByName(updates.select(*current.columns))
    replace_buckets(merged, path, BUCKET_COLUMN)
    updates.unpersist()


def read_upserted(spark: SparkSession, path: str) -> DataFrame:
    return read_buckets(spark, path).drop(BUCKET_COLUMN)


def start_upsert_stream(aggregated: DataFrame, path: str, keys: Sequence[str], checkpoint: str,
                        available_now: bool = True, query_name: str | None = None,
                        bucket: Column | None = None) -> StreamingQuery:
    """Run a streaming aggregation in update mode into a keyed upsert table."""
    use_rocksdb_state(aggregated.sparkSession)

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, path, keys, bucket)

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
