"""Near-duplicate texts by SimHash fingerprints and covering hash tables.

Two fingerprints that differ in at most ``r`` bits always meet in one of
2**(r+1) - 1 tables. Every bit position gets a non-zero code of r+1 bits, and
table ``v`` keeps the positions whose code has an odd number of ones in common
with ``v``. For any r positions some ``v`` is orthogonal to all their codes, so
that table drops just those positions and both fingerprints share its bucket.
No pair is left to chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmart.llm.components import smallest_ids
from shipmart.llm.storage import store

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Buckets with more fingerprints are dealt out again by a second set of tables.
BUCKET_ROWS = 8192


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 if it has no words or is null.

    A-Z are lower-cased, ASCII white space parts the words, repeats count, and a
    text with fewer than ``size`` words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = list(accumulate(len(w) + 1 for w in words))
    hashes = np.fromiter((digest(joined[i:j - 1], HASH_SEED) for i, j in zip([0, *ends], ends[min(size, len(ends)) - 1:])), "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        rows = hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Bit masks over ``positions``; sets that differ in ``radius`` of them agree under at least one."""
    tables = 2 ** (radius + 1) - 1
    return [sum(1 << p for i, p in enumerate(positions) if ((i % tables + 1) & v).bit_count() % 2) for v in range(1, tables + 1)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Every row with the fingerprint of its text, a signed long named print, in place of the text."""
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), size) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(prints)], [*kept, "print"])

    return docs.mapInArrow(run, ", ".join(f"{c} {t}" for c, t in docs.dtypes if c in kept) + ", print long")


def spanning_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (member, first) that join just the values with a chain of steps of at most ``radius`` bits."""
    members, firsts, rest = [], [], values
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        edge = np.array([first])
        while len(edge) and len(rest):
            near, step = np.zeros(len(rest), bool), max(1, (1 << 20) // len(rest))
            for i in range(0, len(edge), step):
                near |= (np.bitwise_count(edge[i:i + step, None] ^ rest) <= radius).any(0)
            edge, rest = rest[near], rest[~near]
            members.append(edge)
            firsts.append(np.full(len(edge), first))
    return np.concatenate(members or [values[:0]]), np.concatenate(firsts or [values[:0]])


def _link_buckets(radius: int, most: int | None):
    """Read rows sorted by bucket and yield the links inside each.

    One bucket is held at a time. If it outgrows ``most`` rows, its rows are
    passed on with the number of its table, to be dealt out again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large = np.zeros((3, 0), np.int64), None

        def out(a, b, table):
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(table, pa.int32())], ["a", "b", "again"])

        def solve(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            cuts = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(0)) + 1
            starts, stops = np.r_[0, cuts], np.r_[cuts, rows.shape[1]]
            a, b = [], []
            for i, j in zip(starts[stops - starts > 1], stops[stops - starts > 1]):
                if most and j - i > most:
                    yield out(rows[2, i:j], rows[2, i:j], rows[0, i:j])
                else:
                    for side, found in zip((a, b), spanning_links(rows[2, i:j].view(np.uint64), radius)):
                        side.append(found.view(np.int64))
            if a:
                yield out(np.concatenate(a), np.concatenate(b), [None] * sum(map(len, a)))

        for batch in batches:
            rows = np.stack([batch[c].to_numpy().astype(np.int64) for c in ("table", "bucket", "print")])
            if large is not None:
                same = (rows[:2] == large).all(0)
                yield out(rows[2, same], rows[2, same], rows[0, same])
                rows = rows[:, ~same]
            if not rows.shape[1]:
                continue
            large, rows = None, np.concatenate([held, rows], 1)
            last = int(np.flatnonzero((rows[:2] == rows[:2, -1:]).all(0))[0])
            if last:
                yield from solve(rows[:, :last])
            held = rows[:, last:]
            if most and held.shape[1] > most:
                yield out(held[2], held[2], held[0])
                large, held = held[:2, :1].copy(), held[:, :0]
        if held.shape[1]:
            yield from solve(held)

    return run


def _links(buckets: DataFrame, radius: int, most: int | None) -> DataFrame:
    return (buckets.repartition("table", "bucket").sortWithinPartitions("table", "bucket", "print")
            .mapInArrow(_link_buckets(radius, most), "a long, b long, again int"))


def fingerprint_links(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to join all that differ in at most ``radius`` bits.

    A bucket yields a spanning forest instead of its pairs. One that holds more
    than BUCKET_ROWS different fingerprints goes through a second set of tables
    over the bits that its own table left free. Those buckets agree on at least
    48 of the 64 bits at the default radius, so none can pass 65,536 values.
    """
    spark = prints.sparkSession
    masks = covering_masks(list(range(64)), radius)
    inner = [(t, [_signed(m) for m in covering_masks([p for p in range(64) if not mask >> p & 1], radius)]) for t, mask in enumerate(masks)]
    print_ = F.col("print")
    dealt = prints.select("print").distinct().select(
        "print", F.posexplode(F.array(*(print_.bitwiseAND(F.lit(_signed(m))) for m in masks))).alias("table", "bucket"))
    first = store(_links(dealt, radius, BUCKET_ROWS), "simhash-links")
    again = (first.where("again IS NOT NULL").select(F.col("a").alias("print"), F.col("again").alias("outer"))
             .join(F.broadcast(spark.createDataFrame(inner, "outer int, masks array<long>")), "outer")
             .select("print", "outer", F.posexplode("masks").alias("inner", "mask"))
             .join(F.broadcast(spark.createDataFrame([(t, _signed(m)) for t, m in enumerate(masks)], "outer int, kept long")), "outer")
             .select("print", (F.col("outer") * len(masks) + F.col("inner")).alias("table"),
                     print_.bitwiseAND(F.col("mask").bitwiseOR(F.col("kept"))).alias("bucket")))
    return first.where("again IS NULL").select("a", "b").unionByName(_links(again, radius, None).select("a", "b"))


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its fingerprint and its group of near-duplicates.

    component_id is the smallest doc_id that can be reached by steps of at most
    ``radius`` differing bits, the row's own included. Null and empty texts have
    fingerprint zero and are linked like any other. Rows with a null doc_id get
    the component of their fingerprint; it is null if no member has an id.
    Repeated rows come out as often as they came in. Other columns are ignored.
    """
    prints = store(fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), size), "fingerprints")
    named = smallest_ids(prints.select(F.col("print").alias("node"), "doc_id"), fingerprint_links(prints, radius))
    return prints.join(named.withColumnRenamed("node", "print"), "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``docs`` with exactly one row of each group of near-duplicates: the one with the smallest doc_id.

    Rows are told apart by their id and a hash of all columns, so texts that share
    an id, or have none, are judged on their own. Rows with an id go before those
    without. A row that is repeated as a whole stays once.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64(*docs.columns).alias("digest"), F.struct("*").alias("doc"))
    prints = store(fingerprints(rows.drop("doc"), size), "fingerprints")
    groups = smallest_ids(prints.select(F.col("print").alias("node"), "doc_id"), fingerprint_links(prints, radius))
    first = prints.join(groups.select(F.col("node").alias("print"), "root"), "print").groupBy("root").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("first"))
    kept = store(first.select("first.doc_id", "first.digest"), "kept")
    once = rows.drop("text").withColumn("copy", F.expr("row_number() OVER (PARTITION BY digest, doc_id ORDER BY digest)")).where("copy = 1")
    return once.join(kept, (once["digest"] == kept["digest"]) & once["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi").select("doc.*")
