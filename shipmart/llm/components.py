"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmart.llm.storage import store


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first())


def _nearest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of each node; partial minima keep a hot node's rows out of the shuffle.

    Stored, so that a join with it has plain scans on both sides and Spark can
    split a busy node's rows between tasks.
    """
    return store(links.groupBy("node").agg(F.min("root").alias("least")), "nearest")


def connected_components(edges: DataFrame) -> DataFrame:
    """Link every node to the smallest node that it can reach.

    ``edges`` has two columns of type long, in any order, repeats allowed. The
    result (node, root) has one row per node that isn't the smallest of its
    component; nodes without a row are roots. No edges give no rows.

    Each pass hangs the larger neighbours of a node on its smallest one, then
    the smaller neighbours too, until the links are stars around the roots.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = store(edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    state = _state(links)
    while state[0]:
        turned = links.select(F.col("root").alias("node"), F.col("node").alias("root"))
        both = links.unionByName(turned)
        least = _nearest(both).select("node", F.least("node", "least").alias("least"))
        larger = (both.where("root > node").join(least, "node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        larger = store(larger, "links")
        nearest = _nearest(larger)
        smaller = (larger.join(nearest, "node").where("root != least")
                   .select(F.col("root").alias("node"), F.col("least").alias("root")))
        hung = nearest.select("node", F.col("least").alias("root"))
        links = store(smaller.unionByName(hung).distinct(), "links")
        before, state = state, _state(links)
        if before == state:
            break
    return links


def smallest_ids(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, root, component_id): each node's component, by its smallest node and by the smallest doc_id of its ``rows`` (node, doc_id).

    Nodes of one component are joined by ``edges``. component_id is null if no row has an id.
    """
    roots = connected_components(edges)
    firsts = store(rows.groupBy("node").agg(F.min("doc_id").alias("first")), "firsts")
    groups = store(firsts.join(roots, "node", "left").select("node", "first", F.coalesce("root", "node").alias("root")), "groups")
    least = store(groups.groupBy("root").agg(F.min("first").alias("component_id")), "least")
    return store(groups.join(least, "root").select("node", "root", "component_id"), "groups")
