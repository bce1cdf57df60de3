"""Packing of tokenized documents into sequences of fixed capacity.

Only token counts matter for packing, and there are no more of them than the
capacity. So the number of pieces of each length is all that is gathered; from
it a plan is made that says, for the n-th piece of a length, where it goes. The
plan grows with the capacity, not with the corpus.

Pieces of more than a third of the capacity fit at most twice in a sequence and
are paired first, each with the longest partner that fits. The smaller ones then
go, longest first, where the least room is left over.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shipmart.llm.storage import store

CAPACITY = 1024
END_ID = 2
TOKENIZER = "byte_bpe_50k.json"
#: Texts whose tokens a task holds at a time.
_ROWS = 500
#: How byte-level BPE parts a text into words before merging.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_encoder(tokenizer_json: str) -> tiktoken.Encoding:
    """A fast encoder with the vocabulary of a byte-level BPE tokenizer file.

    Such files write bytes as printable characters: those that print stand for
    themselves, the others are counted up from 256. Merges must be ranked by id.
    Added tokens, such as an end mark, are one id wherever a text spells them.
    """
    tokenizer = json.loads(tokenizer_json)
    model, added = tokenizer["model"], {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in added and all(c in byte for c in token)}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    order = [model["vocab"][a + b] for a, b in pairs]
    if order != sorted(order):
        raise ValueError("the tokenizer's merges aren't in the order of their ids")
    return tiktoken.Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=added)


def text_encoder(tokenizer_json: str) -> Callable[[str], list[int]]:
    """Encodes any text; the fast encoder gives up on about a million white spaces in a row, which then take the slow one."""
    fast = byte_encoder(tokenizer_json)
    slow = cache(lambda: Tokenizer.from_str(tokenizer_json))

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            return slow().encode(text, add_special_tokens=False).ids

    return encode


def cuts(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` tokens: all full but the first."""
    first = (n - 1) % capacity + 1
    return [(0, first), *((i, capacity) for i in range(first, n, capacity))]


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID, with_tokens: bool = False) -> DataFrame:
    """Tokenize whole texts and cut them into pieces.

    ``task`` and ``place`` number the pieces of each length: place counts those
    of the same length that the same task wrote before.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(tokenizer_json), np.array([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in (whole.slice(i, _ROWS) for whole in batches for i in range(0, whole.num_rows, _ROWS)):
            rows, out, tokens = [], [], []
            for row, text in enumerate(batch["text"]):
                ids = np.array(encode(text.as_py() or ""), "<u4").tobytes() + end
                for piece, (start, length) in enumerate(cuts(len(ids) // 4, capacity)):
                    part = ids[4 * start:4 * (start + length)]
                    rows.append(row)
                    out.append((piece, start, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
                    if with_tokens:
                        tokens.append(np.frombuffer(part, np.int32))
            columns = np.array(out, np.int64).reshape(-1, 6).T
            arrays = [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"]
            if with_tokens:
                arrays.append(pa.array(tokens, pa.list_(pa.int32())))
                names.append("token_ids")
            yield pa.RecordBatch.from_arrays(arrays, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task long, place long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema + (", token_ids array<int>" if with_tokens else ""))


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack ``counts[length]`` pieces of each length.

    Sequences that hold the same lengths are handled as one group. The plan's
    rows are (length, first, sequences, sequence, offset): from the ``first``
    piece of that length on, one goes to each of ``sequences`` neighbours that
    start at ``sequence``; further rounds follow at the next free offset.
    """
    groups: dict[int, list[tuple[int, tuple[tuple[int, int], ...]]]] = defaultdict(list)
    large = {n: c for n, c in counts.items() if 3 * n > capacity and c}
    for n in sorted(large, reverse=True):
        for partner in sorted((m for m in large if m <= min(n, capacity - n)), reverse=True):
            pairs = large[n] // 2 if partner == n else min(large[n], large[partner])
            if pairs:
                groups[capacity - n - partner].append((pairs, ((n, 2),) if partner == n else ((n, 1), (partner, 1))))
                large[n] -= pairs
                large[partner] -= pairs
        if large[n]:
            groups[capacity - n].append((large[n], ((n, 1),)))
            large[n] = 0

    def fill(room: int, sequences: int, inside: tuple, n: int, count: int) -> int:
        """Put up to ``count`` pieces of length n into the sequences of a group; returns how many are left."""
        times = room // n
        full = min(sequences, count // times)
        if full:
            groups[room - times * n].append((full, (*inside, (n, times))))
        count, sequences = count - full * times, sequences - full
        if sequences and count:
            groups[room - count * n].append((1, (*inside, (n, count))))
            count, sequences = 0, sequences - 1
        if sequences:
            groups[room].append((sequences, inside))
        return count

    for n in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        count = counts[n]
        for room in range(n, capacity + 1):
            held = groups.pop(room, [])
            while held and count:
                count = fill(room, *held.pop(), n, count)
            if held:
                groups[room] += held
            if not count:
                break
        if count:
            fill(capacity, -(-count // (capacity // n)), (), n, count)

    plan, sequence, used = [], 0, Counter()
    for room in sorted(groups):
        for sequences, inside in groups[room]:
            offset = 0
            for n, times in inside:
                plan.append((n, used[n], sequences, sequence, offset))
                used[n] += sequences * times
                offset += n * times
            sequence += sequences
    return sorted(plan)


def pack(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID, with_tokens: bool = False) -> DataFrame:
    """Pack all rows of ``docs`` (doc_id, text) into as few sequences as the plan finds.

    Every text is tokenized whole and ended with ``end_id``; null counts as empty
    and gives just that id. Texts longer than the capacity are cut, the others
    stay in one piece. One row per piece: where it stands in its text (piece,
    start, length), a checksum of its ids, and where it goes (sequence_id,
    offset). With ``with_tokens`` the ids come along. Repeated rows and null ids
    are packed like any other; other columns are ignored. ``tokenizer_path``
    defaults to TOKENIZER in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    cut = store(pieces(docs, path, capacity, end_id, with_tokens), "pieces")
    written = cut.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = written.selectExpr("task", "length", "sum(n) OVER (PARTITION BY length ORDER BY task) - n AS before")
    counts = {r.length: r.n for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = np.array(packing_plan(counts, capacity), np.int64).reshape(-1, 5)
    keys = plan[:, 0] << 44 | plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            _, first, sequences, sequence, offset = plan[np.searchsorted(keys, length << 44 | rank, "right") - 1].T
            turn, step = np.divmod(rank - first, sequences)
            columns = {n: batch[n] for n in batch.schema.names if n != "rank"}
            yield pa.RecordBatch.from_pydict(columns | {"sequence_id": sequence + step, "offset": offset + turn * length})

    ranked = cut.join(before, ["task", "length"]).withColumn("rank", F.col("place") + F.col("before")).drop("task", "place", "before")
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", *["token_ids"] * with_tokens, "rank")
    schema = ", ".join(f"{n} {t}" for n, t in ranked.drop("rank").dtypes)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")
