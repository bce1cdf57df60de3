"""Conversations as a prefix trie: how much of them is shared, and what caching it would save.

Every turn adds its hash, mixed with its place, to the hash of what came before,
so equal prefixes get equal keys in every task and the trie needs no pointers.
Counts below each node are rolled up by centroid decomposition: components that
are too large for one task are split over the cluster first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmart.llm.centroids import subtree_sums
from shipmart.llm.storage import store

#: Turns of one conversation that are hashed in one go.
BLOCK_TURNS = 1 << 16
#: Nodes of one component that a task rolls up by itself.
PIECE_NODES = 100_000


def _count_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of each conversation in one sorted partition."""
    last, seen = None, 0
    for batch in batches:
        ids = batch["conv_id"].to_numpy()
        if len(ids):
            starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
            place = np.arange(1, len(ids) + 1) - np.repeat(starts, np.diff(np.r_[starts, len(ids)]))
            place[:starts[1] if len(starts) > 1 else None] += seen if ids[0] == last else 0
            last, seen = ids[-1], place[-1]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["part"], pa.array(place), batch["role"], batch["text"]],
                                             ["conv_id", "part", "place", "role", "text"])


def number_turns(table: DataFrame) -> DataFrame:
    """(conv_id, place, role, text) of ``table`` (conv_id, turn, role, text), where place counts the turns of a conversation from 1.

    Turns are in order of their number, null first, then of role and text. A null
    role or text becomes empty, repeated rows stay, rows without a conv_id go.
    The order is cut into ranges, so a conversation of any length spreads over tasks.
    """
    rows = table.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")), F.monotonically_increasing_id().alias("row"))
    order = ["conv_id", "turn", "role", "text", "row"]
    counted = store(rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", F.spark_partition_id().alias("part"), "role", "text")
                    .mapInArrow(_count_turns, "conv_id long, part int, place long, role string, text string"), "turns")
    parts = counted.groupBy("conv_id", "part").agg(F.max("place").alias("n"))
    before = parts.selectExpr("conv_id", "part", "sum(n) OVER (PARTITION BY conv_id ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before")
    # Only the conversation that runs on from one range into the next has turns before, so there are fewer rows than ranges.
    carried = F.broadcast(store(before.where("before > 0"), "carried"))
    return counted.join(carried, ["conv_id", "part"], "left").select("conv_id", (F.col("place") + F.coalesce("before", F.lit(0))).alias("place"), "role", "text")


def _paths(turns: DataFrame, block_turns: int) -> DataFrame:
    """Each turn with the key (x, y) of the prefix that it ends, that of the prefix before, and the conversation's length.

    A prefix's key is the exclusive or of its turns' hashes. It runs within blocks
    of a conversation; what the blocks before add is joined to the few that need it.
    """
    hashed = turns.select("conv_id", "place", F.expr(f"(place - 1) DIV {block_turns}").alias("block"), F.char_length("text").alias("size"),
                          F.xxhash64("place", "role", "text").alias("own_x"), F.xxhash64("text", "place", "role").alias("own_y"))
    hashed = store(hashed, "turn-hashes")
    blocks = hashed.groupBy("conv_id", "block").agg(F.count("*").alias("n"), F.bit_xor("own_x").alias("x"), F.bit_xor("own_y").alias("y"),
                                                    F.min_by("own_x", "place").alias("first"))
    earlier = "OVER (PARTITION BY conv_id ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    carried = blocks.selectExpr("conv_id", "block", "n", "sum(n) OVER (PARTITION BY conv_id) AS whole", f"bit_xor(x) {earlier} AS before_x",
                                f"bit_xor(y) {earlier} AS before_y", "first_value(first) OVER (PARTITION BY conv_id ORDER BY block) AS began")
    carried = store(carried.where("whole > n").drop("n"), "carried")
    here = "OVER (PARTITION BY conv_id, block ORDER BY place)"
    run = hashed.selectExpr("*", f"bit_xor(own_x) {here} AS run_x", f"bit_xor(own_y) {here} AS run_y", f"first_value(own_x) {here} AS first",
                            "count(*) OVER (PARTITION BY conv_id, block) AS n").join(carried, ["conv_id", "block"], "left")
    keyed = run.selectExpr("conv_id", "place", "size", "coalesce(whole, n) AS total", "coalesce(began, first) AS piece", "own_x", "own_y",
                           "run_x ^ coalesce(before_x, 0L) AS x", "run_y ^ coalesce(before_y, 0L) AS y")
    return store(keyed.selectExpr("conv_id", "place", "size", "total", "piece", "x", "y", "x ^ own_x AS up_x", "y ^ own_y AS up_y"), "paths")


def _roll_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the subtrees of whole pieces; rows come sorted by piece."""
    def solve(rows: np.ndarray) -> pa.RecordBatch:
        place = {key: i for i, key in enumerate(zip(*rows[1:3].tolist()))}
        parent = np.array([place.get(key, -1) for key in zip(*rows[3:5].tolist())], np.int64)
        sums = subtree_sums(parent, rows[5], rows[6:].T)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (rows[1], rows[2], sums[:, 0], sums[:, 1])], ["x", "y", "n_leaves", "saved_tokens"])

    held = np.zeros((8, 0), np.int64)
    for batch in batches:
        held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], 1)
        if held.shape[1] >= PIECE_NODES and (cut := int(np.searchsorted(held[0], held[0, -1]))):
            yield solve(held[:, :cut])
            held = held[:, cut:]
    if held.shape[1]:
        yield solve(held)


def _subtree_totals(nodes: DataFrame, paths: DataFrame, most: int) -> DataFrame:
    """(x, y, n_leaves, saved_tokens) of each node's subtree.

    Pieces of more than ``most`` nodes are split at their centroids until none is
    left: the nodes below are found by the conversations that pass the centroid,
    those above on the path of one of them.
    """
    sums, settled = ["n_leaves", "saved_tokens"], []
    rest = nodes.select("x", "y", "up_x", "up_y", "conv_id", "depth", "piece", "weight", *sums)
    pieces = []
    while True:
        large = store(rest.groupBy("piece").agg(F.count("*").alias("n"), F.max("weight").alias("whole"), F.min("depth").alias("top")).where(F.col("n") > most), "pieces")
        if large.isEmpty():
            break
        pieces.append(rest.join(large, "piece", "left_anti"))
        split = rest.join(large.drop("n"), "piece")
        centres = store(split.where("2 * weight >= whole").groupBy("piece").agg(F.expr("min_by(struct(x, y, conv_id, depth, top, weight, n_leaves, saved_tokens), weight) AS c"))
                        .selectExpr("piece", "c.x AS cx", "c.y AS cy", "c.conv_id AS through", "c.depth AS cut", "c.top AS top", "c.weight AS less",
                                    *(f"c.{s} AS own_{s}" for s in sums)), "centroids")
        onward = store(paths.drop("piece").join(centres, (F.col("up_x") == F.col("cx")) & (F.col("up_y") == F.col("cy"))).selectExpr("conv_id", "piece", "cut", "x AS onward"), "onward")
        dealt = store(split.drop("whole", "top").join(onward, ["conv_id", "piece"], "left").withColumn("below", F.expr("coalesce(depth > cut, false)")), "dealt")
        under = dealt.where("below").groupBy("piece").agg(*(F.sum(s).alias(f"under_{s}") for s in sums))
        found = store(centres.join(under, "piece", "left").select("*", *(F.expr(f"own_{s} + coalesce(under_{s}, 0)").alias(s) for s in sums)), "centroids")
        above = store(paths.select("conv_id", "place", "x", "y").join(found.withColumnRenamed("through", "conv_id"), "conv_id")
                      .where("place < cut AND place >= top").select("x", "y", "less", *sums), "above")
        settled += [found.select(F.col("cx").alias("x"), F.col("cy").alias("y"), *sums), above.select("x", "y", *sums)]
        left = dealt.join(found.select(F.col("cx").alias("x"), F.col("cy").alias("y")), ["x", "y"], "left_anti").join(above.select("x", "y", "less"), ["x", "y"], "left")
        rest = store(left.select("x", "y", "up_x", "up_y", "conv_id", "depth", F.expr("if(below, onward, piece)").alias("piece"),
                                 F.expr("weight - coalesce(less, 0)").alias("weight"), *sums), "rest")
    for piece in pieces:
        rest = rest.unionByName(piece)
    solved = (rest.select("piece", "x", "y", "up_x", "up_y", "weight", *sums).repartition("piece").sortWithinPartitions("piece")
              .mapInArrow(_roll_up, "x long, y long, n_leaves long, saved_tokens long"))
    if not settled:
        return solved
    for part in settled:
        solved = solved.unionByName(part)
    return solved.groupBy("x", "y").agg(*(F.sum(s).alias(s) for s in sums))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = [(key, [r[2] for r in rows]) for key, rows in groupby(zip(*(c.to_pylist() for c in batch.columns)), lambda r: r[:2])]
        columns = zip(*((x, y, ids[0], ",".join(map(str, ids))) for (x, y), ids in runs)) if runs else ((),) * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()))], ["x", "y", "least", "ids"])


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def out(key, digest):
        return pa.RecordBatch.from_pydict({"x": [key[0]], "y": [key[1]], "ends_sha256": [digest.hexdigest()]})

    now, digest = None, None
    for batch in batches:
        found = []
        for x, y, ids in zip(batch["x"].to_pylist(), batch["y"].to_pylist(), batch["ids"].to_pylist()):
            if (x, y) == now:
                digest.update(b",")
            else:
                found += [out(now, digest)] if now else []
                now, digest = (x, y), hashlib.sha256()
            digest.update(ids.encode())
        yield from pa.Table.from_batches(found).combine_chunks().to_batches() if found else ()
    if now:
        yield out(now, digest)


def _end_digests(ends: DataFrame) -> DataFrame:
    """(x, y, ends_sha256) of the ascending ids of the conversations that end at each node.

    Ids are sorted and joined in ranges, however many end at one node; only the
    digest itself has to read a node's pieces one after the other.
    """
    order = ["x", "y", "conv_id"]
    joined = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_join_ids, "x long, y long, least long, ids string")
    return joined.repartition("x", "y").sortWithinPartitions("x", "y", "least").mapInArrow(_digest_ids, "x long, y long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS, piece_nodes: int = PIECE_NODES) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one on.

    ``turns`` is (conv_id, place, role, text) as ``number_turns`` returns it, and
    ``conversations`` (conv_id) names all conversations where some may have no turn.
    A node is named by its smallest member and its depth. n_convs counts the
    conversations that begin with it, n_children the nodes one turn longer, n_leaves
    the childless nodes below it or itself. saved_tokens adds up, over the node and
    all below it, the characters of the last text that need not be read again by
    each further member. ends_sha256 is the digest of the sorted, comma-joined ids of
    the conversations that end there.

    No conversations give no rows. Other columns are ignored.
    """
    paths = _paths(turns, block_turns)
    named = paths.select("conv_id") if conversations is None else conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"))
    named = store(named.distinct(), "conversations")
    nodes = store(paths.groupBy("x", "y").agg(
        F.min("conv_id").alias("conv_id"), F.min("place").alias("depth"), F.count("*").alias("n_convs"), F.min("size").alias("size"), F.min("up_x").alias("up_x"),
        F.min("up_y").alias("up_y"), F.min("piece").alias("piece"), F.sum(F.expr("total - place + 1")).alias("weight")), "nodes")
    children = store(nodes.where("depth > 1").groupBy(F.col("up_x").alias("x"), F.col("up_y").alias("y")).agg(F.count("*").alias("n_children")), "children")
    nodes = store(nodes.join(children, ["x", "y"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                  .selectExpr("*", "if(n_children = 0, 1L, 0L) AS n_leaves", "(n_convs - 1) * size AS saved_tokens"), "nodes")
    totals = store(_subtree_totals(nodes, paths, piece_nodes), "totals")
    turnless = named.join(paths.where("place = 1").select("conv_id"), "conv_id", "left_anti").selectExpr("0L AS x", "0L AS y", "conv_id")
    ends = store(_end_digests(paths.where("place = total").select("x", "y", "conv_id").unionByName(turnless)), "ends")
    rows = nodes.drop("n_leaves", "saved_tokens").join(totals, ["x", "y"])
    tops = rows.where("depth = 1").selectExpr("CAST(NULL AS LONG) AS conv_id", "n_leaves", "saved_tokens")
    root = tops.unionByName(named.selectExpr("conv_id", "0L AS n_leaves", "0L AS saved_tokens")).selectExpr(
        "0L AS x", "0L AS y", "min(conv_id) AS conv_id", "0L AS depth", "CAST(NULL AS LONG) AS parent_conv_id", "count(conv_id) AS n_convs",
        "count(*) - count(conv_id) AS n_children", "greatest(sum(n_leaves), 1L) AS n_leaves", "coalesce(sum(saved_tokens), 0L) AS saved_tokens")
    root = store(root.where("n_convs > 0"), "root")
    over = nodes.select(F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("conv_id").alias("parent_conv_id")).unionByName(
        root.selectExpr("x AS up_x", "y AS up_y", "conv_id AS parent_conv_id"))
    columns = ["x", "y", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    whole = store(rows.join(over, ["up_x", "up_y"]).select(columns).unionByName(root), "trie")
    return whole.join(ends, ["x", "y"], "left").select(*columns[2:], F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
