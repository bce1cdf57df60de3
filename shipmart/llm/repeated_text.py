"""Removal of long passages that occur more than once in a corpus.

A passage counts as repeated if ``WINDOW`` bytes of it also start anywhere else.
Sorting every suffix of a large corpus would move it many times over, so the
suffixes are first grouped by content. Each window picks the anchor with the
smallest hash among its short grams; equal windows pick equal anchors, so they
meet in the group of that gram wherever they stand. Neighbouring windows mostly
share an anchor, which leaves about one row per 90 bytes:

1. stretches of windows around an anchor that occur twice as a whole are
   repeated throughout; counting their hashes settles them;
2. the other stretches whose gram also stands elsewhere are suffix-sorted, to
   the right and to the left of the anchor. A window is repeated if another
   stretch shares both its left and its right part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shipmart.llm.storage import store
from shipmart.llm.suffix_sort import suffix_order

WINDOW = 200
GRAM = 24
#: Stretches that one suffix sort holds; a gram with more of them is settled window by window.
SORT_ROWS = 10_000
_BLOCK = 1 << 18
_BASE, _MIX = np.uint64(0xD1342543DE82EF95), np.uint64(0xFF51AFD7ED558CCD)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, by doubling."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def anchors(data: np.ndarray, parts: np.ndarray, window: int, powers: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Anchors of all windows of ``data`` that don't cross the given part ends.

    Returns for each anchor its place, the first and the last window start that
    chose it, and the hash of its gram.
    """
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[0][:n], out=sums[1:])
    grams = (sums[GRAM:] - sums[:-GRAM]) * powers[1][:n - GRAM + 1]
    grams ^= grams >> np.uint64(32)
    grams *= _MIX
    grams ^= grams >> np.uint64(29)
    low = np.uint64((1 << 24) - 1)
    least = _least((grams & ~low) | np.arange(len(grams), dtype=np.uint64), window - GRAM + 1)
    valid = np.ones(n + 1, np.int8)
    for end in parts:
        valid[max(0, end - window + 1):end] = 0
    starts = np.flatnonzero(valid[:len(least)])
    at = (least[starts] & low).astype(np.int64)
    turns = np.flatnonzero(np.diff(at)) + 1
    if not len(starts):
        return at, starts, starts, grams[:0]
    first, last = np.r_[0, turns], np.r_[turns, len(at)] - 1
    return at[first], starts[first], starts[last], grams[at[first]]


def _blocks(texts: list[bytes], window: int) -> Iterator[tuple[bytes, list[tuple[int, int, int]]]]:
    """Join short texts and cut long ones into blocks: (bytes, parts as (row, place in block, place in text))."""
    joined, parts, size = [], [], 0
    for row, text in enumerate(texts):
        for start in range(0, max(1, len(text) - window + 1), _BLOCK):
            piece = text[start:start + _BLOCK + window - 1]
            if len(piece) < window:
                continue
            if size + len(piece) > 2 * _BLOCK and parts:
                yield b"".join(joined), parts
                joined, parts, size = [], [], 0
            joined.append(piece)
            parts.append((row, size, start))
            size += len(piece)
    if parts:
        yield b"".join(joined), parts


def _find_anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = None
        for batch in batches:
            if powers is None:
                powers = _powers(_BASE, 2 * _BLOCK + window), _powers(_INVERSE, 2 * _BLOCK + window)
            texts = [(t.as_py() or "").encode() for t in batch["text"]]
            for block, parts in _blocks(texts, window):
                rows, places, offsets = (np.array(x) for x in zip(*parts))
                at, first, last, grams = anchors(np.frombuffer(block, np.uint8), np.r_[places[1:], len(block)], window, powers)
                part = np.searchsorted(places, first, "right") - 1
                shift = offsets[part] - places[part]
                digest = xxhash.xxh64_intdigest
                around = np.fromiter((digest(block[i:j]) for i, j in zip(first.tolist(), (last + window).tolist())), np.uint64, len(first))
                source = pa.array(rows[part])
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(source), batch["digest"].take(source), *(pa.array((x + shift).astype(np.int32)) for x in (at, first, last)),
                     pa.array(grams.view(np.int64)), pa.array(around.view(np.int64))],
                    ["id", "digest", "at", "first", "last", "gram", "around"])
    return run


def _cut_stretches(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                text, found = one["text"][0].as_py().encode(), pa.RecordBatch.from_struct_array(one["found"].flatten())
                cuts = [text[i:j + window] for i, j in zip(found["first"].to_pylist(), found["last"].to_pylist())]
                same = pa.array(np.zeros(len(cuts), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [one["id"].take(same), one["digest"].take(same), found["at"], found["first"], found["last"], found["gram"], found["copies"], found["share"], pa.array(cuts, pa.binary())],
                    ["id", "digest", "at", "first", "last", "gram", "copies", "share", "bytes"])
    return run


def repeated_windows(data: np.ndarray, ends: np.ndarray, left: np.ndarray, last: np.ndarray, groups: np.ndarray, window: int) -> np.ndarray:
    """For stretches around equal grams, which windows occur in another stretch of the group.

    A stretch ends at ``ends`` in ``data``, its anchor stands ``left`` bytes after
    its start, and its windows start 0 to ``last`` bytes after its start. The
    result has a row per stretch and a column per window, counted by how far
    before the anchor the window starts.
    """
    n, starts = len(ends), np.r_[0, ends[:-1]]
    right_order, right_shared = suffix_order(data, starts + left, ends - starts - left, groups)
    left_order, left_shared = suffix_order(data[::-1], len(data) - starts - left, left, groups)
    found, right, before = np.zeros((n, int(left.max(initial=0)) + 1), bool), np.empty(n, np.int64), np.empty(n, np.int64)
    for back in range(found.shape[1]):
        right[right_order] = np.cumsum(right_shared < window - back)
        before[left_order] = np.cumsum(left_shared < back)
        rows = np.flatnonzero((back <= left) & (back >= left - last))
        kinds = right[rows] * (n + 1) + before[rows]
        order = np.argsort(kinds, kind="stable")
        same = np.diff(kinds[order]) == 0
        found[rows[order], back] = np.r_[False, same] | np.r_[same, False] if len(rows) else False
    return found


def _sort_stretches(window: int, most: int):
    """Read stretches ordered by gram; yield the repeated window starts of those that stand alone.

    Stretches with a share above zero belong to grams with more than ``most`` of
    them. They yield a hash for every window instead.
    """
    names = ["id", "digest", "first", "last", "window", "alone"]

    def solve(rows: pa.Table) -> pa.RecordBatch:
        cuts = rows["bytes"].to_pylist()
        at, first, last = (rows[c].to_numpy().astype(np.int64) for c in ("at", "first", "last"))
        found = repeated_windows(np.frombuffer(b"".join(cuts), np.uint8), np.cumsum([len(c) for c in cuts]), at - first, last - first,
                                 np.unique(rows["gram"].to_numpy(), return_inverse=True)[1], window)
        found &= (rows["copies"].to_numpy() == 1)[:, None]
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, low), (_, high) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        ranges = [pa.array((at[row] - x).astype(np.int32)) for x in (high - 1, low)]
        taken = rows.select(["id", "digest"]).combine_chunks().take(pa.array(row))
        return pa.RecordBatch.from_arrays([taken["id"].combine_chunks(), taken["digest"].combine_chunks(), *ranges, pa.nulls(len(row), pa.int64()), pa.nulls(len(row), pa.bool_())], names)

    def spell_out(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        for x in rows.to_pylist():
            starts = np.arange(x["first"], x["last"] + 1, dtype=np.int32)
            hashes = np.array([xxhash.xxh64_intdigest(x["bytes"][i:i + window]) for i in range(len(starts))], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(starts), x[c])) for c in ("id", "digest")] + [pa.array(starts)] * 2
                                             + [pa.array(hashes), pa.array([x["copies"] == 1] * len(starts))], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            dealt = pc.greater(rows["share"], 0)
            yield from spell_out(rows.filter(dealt))
            rows = rows.filter(pc.invert(dealt))
            held = pa.concat_tables([held, rows]) if held is not None else rows
            # Rows that the corpus holds several times bring each of their stretches as often.
            stretch = np.stack([held[c].to_numpy() for c in ("gram", "id", "digest", "at")])
            held = held.filter(pa.array(np.r_[True, (np.diff(stretch) != 0).any(0)][:held.num_rows]))
            grams = held["gram"].to_numpy()
            whole = int(np.searchsorted(grams, grams[-1])) if len(grams) else 0
            if whole >= most // 2:
                yield from split(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None:
            yield from split(held)

    def split(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        """Solve whole grams in runs of bounded size."""
        grams, start = rows["gram"].to_numpy(), 0
        while start < len(grams):
            end = start + most
            end = int(np.searchsorted(grams, grams[end])) if end < len(grams) else len(grams)
            yield solve(rows.slice(start, end - start))
            start = end

    return run


def repeated_starts(docs: DataFrame, window: int = WINDOW, sort_rows: int = SORT_ROWS) -> DataFrame:
    """(id, digest, first, last): runs of starts of windows that also start elsewhere; ``docs`` is (id, digest, text)."""
    found = store(docs.mapInArrow(_find_anchors(window), "id long, digest long, at int, first int, last int, gram long, around long"), "anchors")
    # Stored, so that the join below reads two plain tables and Spark can split a stretch that occurs very often.
    kinds = store(found.groupBy("gram", "around").agg(F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("id", "digest", "at", "first", "last"))), "stretches")
    whole = found.join(kinds.where("copies > 1").select("gram", "around"), ["gram", "around"]).select("id", "digest", "first", "last")
    grams = store(kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1"), "grams")
    # Stretches of a very common gram are dealt out; those of any other gram meet in one task, where they are sorted.
    share = F.when(F.col("kinds") > sort_rows, F.pmod(F.xxhash64("around"), F.lit(1 << 20)) + 1).otherwise(0).cast("int").alias("share")
    others = kinds.join(grams, "gram").select("id", "digest", F.struct("at", "first", "last", "gram", "copies", share).alias("found"))
    wanted = others.groupBy("id", "digest").agg(F.collect_list("found").alias("found"))
    cut = docs.join(wanted, ["id", "digest"]).mapInArrow(
        _cut_stretches(window), "id long, digest long, at int, first int, last int, gram long, copies long, share int, bytes binary")
    sorted_ = store(cut.repartition("gram", "share").sortWithinPartitions("gram", "id", "digest", "at").mapInArrow(
        _sort_stretches(window, sort_rows), "id long, digest long, first int, last int, window long, alone boolean"), "repeats")
    windows = sorted_.where("window IS NOT NULL")
    twice = windows.groupBy("window").count().where("count > 1").select("window")
    columns = ["id", "digest", "first", "last"]
    return (whole.unionByName(sorted_.where("window IS NULL").select(columns))
            .unionByName(windows.where("alone").join(twice, "window").select(columns)))


def removed_runs(starts: list[dict] | None, window: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by windows that start in the given ranges."""
    runs: list[list[int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in starts or ()):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], last + window)
        else:
            runs.append([first, last + window])
    return [(a, b) for a, b in runs]


def _keep(window: int):
    @arrow_udf("struct<kept binary, n_spans long>")
    def kept(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        out, counts = [], []
        for text, starts in zip(texts, repeats):
            data, end, parts, runs = (text.as_py() or "").encode(), 0, [], removed_runs(starts.as_py(), window)
            for a, b in runs:
                parts.append(data[end:a])
                end = b
            out.append(b"".join([*parts, data[end:]]))
            counts.append(len(runs))
        return pa.StructArray.from_arrays([pa.array(out, pa.binary()), pa.array(counts, pa.int64())], ["kept", "n_spans"])
    return kept


def _with_kept(docs: DataFrame, window: int) -> DataFrame:
    """(row, kept): each row of ``docs`` as a struct beside what stays of its text."""
    key = [F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.xxhash64("text").alias("digest")]
    texts = docs.select(*key, "text").where(F.octet_length("text") >= window)
    runs = repeated_starts(texts, window).groupBy("id", "digest").agg(F.collect_list(F.struct("first", "last")).alias("repeats"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), *key).join(runs, ["id", "digest"], "left")
    return rows.select("row", _keep(window)("row.text", "repeats").alias("kept"))


def repeated_text_report(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """What removing repeated passages does to each row of ``docs`` (doc_id, text).

    Every byte goes that is covered by ``window`` bytes which also start anywhere
    else in the corpus, the same text included. Texts are UTF-8 bytes, null is
    empty, and texts shorter than the window stay whole. Rows are told apart by
    id and text, so ids may be null or repeated; a row that occurs twice is
    repeated throughout. Other columns are ignored.
    """
    n_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    return _with_kept(docs, window).select(
        "row.doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept.kept")).alias("n_removed"),
        "kept.n_spans", F.sha2("kept.kept", 256).alias("kept_sha256"))


def remove_repeated_text(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without its repeated passages; n_chars follows if there is such a column.

    All rows stay, also those whose text is now empty. Characters that a passage
    cuts in two go with it. Null texts stay null.
    """
    decode = _decoded()
    out = _with_kept(docs, window).withColumn(
        "text", F.when(F.col("kept.n_spans") > 0, decode("kept.kept")).otherwise(F.col("row.text")))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("kept.n_spans") > 0, F.length("text")).otherwise(F.col("row.n_chars")).cast(dict(docs.dtypes).get("n_chars", "long")) if "n_chars" in docs.columns else None}
    return out.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def _decoded():
    @arrow_udf("string")
    def decoded(kept: pa.Array) -> pa.Array:
        return pa.array([x.as_py().decode("utf-8", "ignore") for x in kept], pa.string())
    return decoded
