"""Exact near-duplicates by the share of word shingles that two texts have in common.

Similar sets share one of their rarest shingles, so an index of those finds all
candidates. Two things keep the work near the size of the input, however many
copies there are:

* Index lists are read in blocks of similar set size, and entries that stand too far
  back in their set's order to meet enough others are skipped.
* A list isn't compared pair by pair. All its sets are compared with one of them,
  and those that are close to it take over its answers. Only sets that are not
  close, and those close ones that they could still reach by the triangle
  inequality, are compared with one another.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmart.llm.components import connected_components, smallest_ids
from shipmart.llm.storage import likely_rows, store

SHINGLE_WORDS = 5
PERCENT = 80
#: Shingles counted in one go; half as many are ranked by their number.
COUNTED = 1 << 22
#: Sets that one task compares with their leader, and sets in a block that is compared pair by pair.
GROUP_SETS = 4096
BLOCK_SETS = 256
#: Repeated shingles are numbered from here, the hashes of the others stay below.
_COMMON = 1 << 62
_LAST = (1 << 63) - 1
_FACTOR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The hashes of a text's distinct word shingles, ascending.

    A-Z are lower-cased and ASCII white space parts the words. A text with fewer
    than ``size`` words is one shingle, a text without words or a null has none.
    """
    words = (text or "").encode().lower().split()
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    span = min(size, len(codes))
    out = codes[:len(codes) - span + 1].copy()
    for i in range(1, span):
        out *= _FACTOR
        out += codes[i:len(codes) - span + 1 + i]
    out ^= out >> np.uint64(32)
    out *= _MIX
    out.sort()
    return out[np.r_[True, out[1:] != out[:-1]]] if words else out[:0]


def _key(tokens: np.ndarray) -> int:
    """A set's own hash, as a signed long."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(tokens.tobytes())).astype(np.int64))


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({n: c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for n, c in columns.items()})


def _describe(size: int) -> Callable:
    """For each row its id, set size and set key; beside them, how often each shingle repeats among some millions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0

        def counted() -> pa.RecordBatch:
            tokens = np.sort(np.concatenate(held))
            tokens, counts = np.unique(tokens[1:][tokens[1:] == tokens[:-1]], return_counts=True)
            tokens, counts = tokens.view(np.int64).tolist(), (counts + 1).tolist()
            none = [None] * (len(tokens) + 1)
            return _batch(doc_id=none, key=none, n=none, token=[None, *tokens], seen=[1, *counts])

        for batch in batches:
            sets = [shingles(t.as_py(), size) for t in batch["text"]]
            none = [None] * len(sets)
            yield _batch(doc_id=batch["doc_id"], key=[_key(s) for s in sets], n=[len(s) for s in sets], token=none, seen=none)
            held += [s for s in sets if len(s)]
            total += sum(map(len, sets))
            if total >= COUNTED:
                yield counted()
                held, total = [], 0
        if held:
            yield counted()

    return run


def _common_shingles(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Shingles that repeat, ascending, the rank of each by its number, and from which rank on they are very common.

    Each count leaves out single occurrences, so a number is too small by at most
    one per count; a row without a shingle stands for the count itself. Whatever the
    data are, no more than half of COUNTED shingles can be very common. The most
    frequent of the others fill the table up to that size.
    """
    often = 2 * counts.where("token IS NULL").count()
    known = store(counts.where("token IS NOT NULL").groupBy("token").agg(F.sum("seen").alias("seen")), "repeated")
    least, room = often + 1, COUNTED // 2
    for power, n in sorted(known.groupBy(F.floor(F.log2("seen")).alias("power")).count().collect(), reverse=True):
        room -= n
        least = min(least, 2 ** power) if room >= 0 else least
    table = known.where(F.col("seen") >= least).toArrow()
    tokens, seen = (table[c].to_numpy().astype(np.int64) for c in ("token", "seen"))
    tokens = tokens.view(np.uint64)
    order = np.argsort(tokens)
    tokens, seen = tokens[order], seen[order]
    rank = np.empty(len(tokens), np.int64)
    rank[np.lexsort((tokens, seen))] = np.arange(len(tokens))
    return tokens, rank, int((seen <= often).sum())


def _ordered(tokens: np.ndarray, common: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """A set's shingles as ascending numbers in an order that all sets share: repeated ones last, the most common at the end."""
    at = np.minimum(np.searchsorted(common, tokens), max(len(common) - 1, 0))
    known = common[at] == tokens if len(common) else np.zeros(len(tokens), bool)
    return np.concatenate([(tokens[~known] >> np.uint64(2)).view(np.int64), _COMMON + np.sort(rank[at[known]])])


def _sketches(size: int, percent: int, common: np.ndarray, rank: np.ndarray) -> Callable:
    """The first shingles of each set in the shared order: enough that similar sets have one of them in common."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for t in batch["text"] if len(s := shingles(t.as_py(), size))]
            first = [_ordered(s, common, rank)[:len(s) * (100 - percent) // 100 + 1] for s in sets]
            yield _batch(key=[_key(s) for s in sets], n=[len(s) for s in sets], tokens=pa.array(first, pa.list_(pa.int64())))

    return run


def _follow(percent: int) -> Callable:
    """Read whole index lists, sorted by shingle, and name a leader for each block of similar sizes."""
    def blocks(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.r_[True, (rows[[0, 4], 1:] != rows[[0, 4], :-1]).any(0)])
        return starts, np.diff(np.r_[starts, rows.shape[1]])

    def solve(rows: np.ndarray) -> pa.RecordBatch:
        rows = np.concatenate([rows, rows + np.array([[0], [0], [0], [0], [1]])], 1)
        rows = rows[:, np.lexsort((rows[1], rows[2], rows[4], rows[0]))]
        starts, sizes = blocks(rows)
        first, largest = np.repeat(np.minimum.reduceat(rows[3], starts), sizes), np.repeat(np.maximum.reduceat(rows[2], starts), sizes)
        rows = rows[:, (np.repeat(sizes, sizes) > 1) & ((rows[3] + first) * (100 + percent) <= (rows[2] + largest) * (100 - percent))]
        pairs = np.zeros((2, 0), np.int64)
        if rows.shape[1]:
            starts, sizes = blocks(rows)
            pairs = np.stack([rows[1], np.repeat(rows[1, starts], sizes)])
            pairs = np.unique(pairs[:, pairs[0] != pairs[1]], axis=1)
        return _batch(key=pairs[0], leader=pairs[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((5, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], 1)
            if cut := int(np.searchsorted(held[0], held[0, -1])) if held.shape[1] else 0:
                yield solve(held[:, :cut])
                held = held[:, cut:]
        if held.shape[1]:
            yield solve(held)

    return run


def _read_sets(size: int) -> Callable:
    """The shingles of the wanted sets, from the text of one document each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(k, s) for k, t in zip(batch["key"].to_pylist(), batch["text"]) if _key(s := shingles(t.as_py(), size)) == k]
            yield _batch(key=[k for k, _ in sets], n=[len(s) for _, s in sets], tokens=pa.array([np.sort(s.view(np.int64)) for _, s in sets], pa.list_(pa.int64())))

    return run


def _apart_from_leader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles each set and its leader don't share, at least; exact for whole sets.

    Both are known up to where the shorter of two sketches ends. A leader comes
    before its sets.
    """
    now, chief, chief_n = None, None, 0
    for batch in batches:
        found = []
        for leader, share, key, n, tokens in zip(*(batch[c].to_pylist() for c in ("leader", "share", "key", "n")), batch["tokens"]):
            own = tokens.values.to_numpy()
            if (leader, share) != now:
                now, chief, chief_n = (leader, share), own, n
            elif key != leader:
                end = min(s[-1] if len(s) < k else _LAST for s, k in ((own, n), (chief, chief_n)))
                a, b = own[:np.searchsorted(own, end, side="right")], chief[:np.searchsorted(chief, end, side="right")]
                same = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum()) if len(b) else 0
                found.append((leader, key, n, chief_n, len(a) + len(b) - 2 * same + abs(n - len(a) - chief_n + len(b))))
        if found:
            yield _batch(**dict(zip(("leader", "key", "n", "leader_n", "apart"), zip(*found))))


def _spanning(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links (member, first) that join the same rows as the matrix ``linked``."""
    links, rest = [], np.ones(len(linked), bool)
    while rest.any():
        first = int(rest.argmax())
        edge = np.zeros(len(linked), bool)
        edge[first] = True
        rest[first] = False
        while edge.any():
            edge = linked[edge].any(0) & rest
            rest &= ~edge
            links += [(int(i), first) for i in np.flatnonzero(edge)]
    return links


def _in_common(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements every two of the ``sets`` share, as a matrix; only elements of several sets are looked at."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    tokens, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[column]
    owner, place = owner[place >= 0], place[place >= 0]
    both = np.zeros((len(sets), len(sets)))
    for start in range(0, int((counts > 1).sum()), 4096):
        held, now = np.zeros((len(sets), 4096), np.float32), (place >= start) & (place < start + 4096)
        held[owner[now], place[now] - start] = 1
        both += held @ held.T
    return both


def _similar(both: np.ndarray, n: np.ndarray, percent: int) -> np.ndarray:
    return (100 + percent) * both >= percent * (n[:, None] + n)


def _may_be_similar(sketches: list[np.ndarray], n: np.ndarray, percent: int) -> np.ndarray:
    """Which sets could be similar by all that their sketches tell.

    Up to where the shorter of two sketches ends, both sets are known, so
    what differs there differs for good. Beyond, at least their sizes are known.
    """
    ends = np.array([s[-1] if len(s) < k else _LAST for s, k in zip(sketches, n)])
    known = np.stack([np.searchsorted(s, ends, side="right") for s in sketches])
    rest = n[:, None] - known
    return _similar(_in_common(sketches) + np.minimum(rest, rest.T), n, percent)


def _by_block(solve: Callable, names: tuple[str, ...]) -> Callable:
    """Give ``solve`` all rows of one block at a time: their keys, sizes, groups so far, and elements."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows = None, []

        def solved() -> list[tuple]:
            if len(rows) < 2:
                return []
            keys, n, group, sets = zip(*rows)
            return solve(now, keys, np.array(n), np.array(group), sets)

        for batch in batches:
            found = []
            for block, *row, tokens in zip(zip(*(batch[c].to_pylist() for c in ("leader", "low", "high"))), *(batch[c].to_pylist() for c in ("key", "n", "part")), batch["tokens"]):
                if block != now:
                    found += solved()
                    now, rows = block, []
                rows.append((*row, tokens.values.to_numpy()))
            if found:
                yield _batch(**dict(zip(names, zip(*found))))
        if found := solved():
            yield _batch(**dict(zip(names, zip(*found))))

    return run


def _with_partner(percent: int) -> Callable:
    """Rows of a block that may be similar to one that they aren't linked with yet."""
    def solve(block, keys, n, group, sketches):
        near = _may_be_similar(sketches, n, percent) & (group[:, None] != group)
        return [(*block, keys[i], n[i], group[i]) for i in np.flatnonzero(near.any(0))]

    return solve


def _linked(percent: int) -> Callable:
    def solve(block, keys, n, group, sets):
        return [(keys[i], keys[j]) for i, j in _spanning(_similar(_in_common(sets), n, percent))]

    return solve


def _candidates(sketches: DataFrame, percent: int, often: int) -> DataFrame:
    """(key, leader): every two similar sets have a leader in common, or one leads the other.

    The lists of very common shingles, numbered from ``often`` on, don't go to single tasks.
    """
    # Sizes in steps; the sets that can be similar are at most one step apart.
    band = F.floor(F.log("n") / (math.log(100 / percent) * 1.0001))
    entries = sketches.select("key", "n", band.alias("band"), F.posexplode("tokens").alias("place", "token"))
    rare = (entries.where(F.col("token") < often).select("token", "key", "n", "place", "band").repartition("token").sortWithinPartitions("token")
            .mapInArrow(_follow(percent), "key long, leader long"))
    common = entries.where(F.col("token") >= often).select("token", "key", "n", F.explode(F.array("band", F.col("band") + 1)).alias("band"))
    leaders = store(common.groupBy("token", "band").agg(F.min(F.struct("n", "key")).alias("least")).select("token", "band", F.col("least.key").alias("leader")), "leaders")
    return store(rare.unionByName(common.join(leaders, ["token", "band"]).where("key != leader").select("key", "leader")).distinct(), "candidates")


def _compared(pairs: DataFrame, elements: DataFrame, percent: int, group_sets: int) -> DataFrame:
    """How far apart the two sets of each pair (key, leader) are, and whether they are close enough to be linked.

    Sets that follow one leader are shared out over tasks, each with a copy of the leader.
    """
    shares = store(pairs.groupBy("leader").agg(F.ceil(F.count("*") / group_sets).alias("shares")), "shares")
    led = pairs.join(shares, "leader").select("leader", F.pmod(F.xxhash64("key"), "shares").alias("share"), "key", F.lit(1).alias("place"))
    chiefs = shares.select("leader", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.col("leader").alias("key"), F.lit(0).alias("place"))
    apart = (led.unionByName(chiefs).join(elements, "key").select("leader", "share", "place", "key", "n", "tokens").repartition("leader", "share")
             .sortWithinPartitions("leader", "share", "place").mapInArrow(_apart_from_leader, "leader long, key long, n long, leader_n long, apart long"))
    return store(apart.withColumn("close", F.expr(f"apart * {100 + percent} <= (n + leader_n) * {100 - percent}")), "apart")


def set_links(docs: DataFrame, sets: DataFrame, counts: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT, group_sets: int = GROUP_SETS,
              block_sets: int = BLOCK_SETS) -> DataFrame:
    """Links (a, b) between set keys, enough to join all sets with a Jaccard similarity of ``percent`` or more."""
    repeated, rank, often = _common_shingles(counts)
    sketches = docs.select("text").mapInArrow(_sketches(size, percent, repeated, rank), "key long, n long, tokens array<long>")
    sketches = store(sketches.withColumn("copy", F.expr("row_number() OVER (PARTITION BY key ORDER BY n)")).where("copy = 1").drop("copy"), "sketches")

    firsts = store(sets.groupBy("key").agg(F.min("doc_id").alias("holder")), "firsts")

    def whole(keys: DataFrame) -> DataFrame:
        holders = store(firsts.join(keys.distinct(), "key"), "holders")
        held = likely_rows(docs, "doc_id", holders.select("holder"))
        texts = held.join(holders, F.col("doc_id").eqNullSafe(F.col("holder"))).select("key", "text")
        return store(texts.mapInArrow(_read_sets(size), "key long, n long, tokens array<long>"), "sets")

    pairs = _candidates(sketches, percent, _COMMON + often)
    rough = _compared(pairs, likely_rows(sketches, "key", pairs.select(F.explode(F.array("key", "leader")).alias("key"))), percent, group_sets)
    likely = rough.where("close").select("key", "leader")
    exact = _compared(likely, whole(likely.select("key").unionByName(likely.select(F.col("leader").alias("key")))), percent, group_sets)
    apart = rough.where("NOT close").unionByName(exact)
    # A set that isn't close can only be similar to sets at about the same distance from the leader.
    far = store(apart.where("NOT close").groupBy("leader").agg(F.min("apart").alias("least"), F.max("n").alias("largest")), "far")
    reach = f"(n + least(largest, n * 100 / {percent})) * {100 - percent} / {100 + percent}"
    left = store(apart.join(far, "leader").where(f"NOT close OR apart >= least - {reach}").select("leader", "key", "n"), "left")
    linked = connected_components(apart.where("close").select("key", "leader"))
    blocks = store(left.groupBy("leader").agg(F.count("*").alias("rows")).where("rows > 1").select("leader", F.ceil(F.col("rows") / block_sets).alias("blocks")), "blocks")
    parts = left.join(linked.withColumnRenamed("node", "key"), "key", "left").select("leader", "key", "n", F.coalesce("root", "key").alias("part"))
    dealt = parts.join(blocks, "leader").withColumn("own", F.pmod(F.xxhash64("key"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("leader", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "key", "n", "part")
    block = ["leader", "low", "high"]

    def compare(rows: DataFrame, elements: DataFrame, solve: Callable, schema: str) -> DataFrame:
        names = tuple(c.split()[0] for c in schema.split(", "))
        return (rows.join(elements.select("key", "tokens"), "key").select(*block, "key", "n", "part", "tokens").repartition(*block).sortWithinPartitions(*block)
                .mapInArrow(_by_block(solve(percent), names), schema))

    near = likely_rows(sketches, "key", left.join(blocks, "leader", "left_semi").select("key"))
    likely = store(compare(dealt, near, _with_partner, "leader long, low long, high long, key long, n long, part long"), "likely")
    found = compare(likely, whole(likely.select("key")), _linked, "a long, b long")
    return linked.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(found)


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its number of distinct shingles and its group of near-duplicates.

    Texts are linked if the shingles that both have are at least ``percent`` percent
    of those that either has. component_id is the smallest doc_id that links lead to,
    the row's own included. Null texts and texts without words are linked with
    nothing. Rows with a null doc_id get the component of their text; it is null if
    no member has an id. Repeated rows come out as often as they came in. Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = store(docs.mapInArrow(_describe(size), "doc_id long, key long, n long, token long, seen long"), "shingle-sets")
    sets, counts = described.where("key IS NOT NULL").select("doc_id", "key", "n"), described.where("key IS NULL").select("token", "seen")
    named = smallest_ids(sets.where("n > 0").select(F.col("key").alias("node"), "doc_id"), set_links(docs, sets, counts, size, percent))
    return sets.join(named.select(F.col("node").alias("key"), "component_id"), "key", "left").select("doc_id", F.col("n").alias("n_shingles"), F.expr("if(n = 0, doc_id, component_id)").alias("component_id"))
