"""Secrets in text: known forms, and strings that look drawn at random.

Passwords and keys named in the text, access key ids and long hex strings are
found by pattern. Other keys are just random letters, so every long run of key
characters goes through a battery of tests for the smallest encoding that fits
it: letter counts against a uniform alphabet, runs above and below the middle of
the alphabet, and correlation between neighbours. A run that passes as random is
reported only if ordinary text is unlikely to have letters so even, or to have its
letters follow each other so; what follows what is learned from all documents. How
many chance finds the corpus lets through is held down for short and long runs
separately.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

KINDS = ("assign", "access", "hex", "random")
PLACEHOLDER = "[SECRET]"
#: Expected share of chance finds among the random-looking strings that are reported.
FALSE_SHARE = 0.001
#: A string is not random if any test of the battery finds it less likely than this.
LEAST_CHANCE = 0.001
LEAST_LENGTH = 20

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: An equals sign can only pad the end; elsewhere it parts a name from its value.
_RUN = re.compile(r"[A-Za-z0-9+/_-]{%d,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?" % LEAST_LENGTH)


@dataclass(frozen=True)
class Encoding:
    """An alphabet, and how much more often than chance two letters of ordinary text in it are equal."""

    letters: str
    excess: float


_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: Smallest first; a string belongs to the first alphabet that holds all its letters.
ENCODINGS = (
    Encoding(_DIGITS + "abcdef", 0.6), Encoding(_DIGITS + "ABCDEF", 0.6), Encoding(_LOWER.upper() + "234567", 1.2),
    Encoding(_LOWER + _DIGITS, 1.4), Encoding(_LOWER.upper() + _LOWER + _DIGITS, 3.0),
    Encoding(_LOWER.upper() + _LOWER + _DIGITS + "+/", 3.0), Encoding(_LOWER.upper() + _LOWER + _DIGITS + "-_", 3.0),
)
#: Characters of keys, and for each byte its place among them or, for all others, the place after the last.
_KEY_LETTERS = (_LOWER.upper() + _LOWER + _DIGITS + "+/-_").encode()
_OTHER = len(_KEY_LETTERS)
_PLACE_OF_BYTE = np.array([_KEY_LETTERS.find(b) % (_OTHER + 1) for b in range(256)])
_PLACES = [{letter: i for i, letter in enumerate(e.letters)} for e in ENCODINGS]


def _tail(z: float) -> float:
    """The chance that a normal value exceeds z."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def chance_if_ordinary(text: str, pairs: np.ndarray | None = None) -> float:
    """How likely ordinary text would look as random as ``text`` does; 1 if the battery rejects it.

    With ``pairs`` as ``letter_pairs`` gives them, the order of the letters counts
    too: ordinary text is r times likelier as a random string with a chance of at
    most 1 / r.
    """
    body = text.rstrip("=")
    kind = next((k for k, places in enumerate(_PLACES) if all(c in places for c in body)), None)
    if kind is None or len(body) < LEAST_LENGTH or not re.search("[0-9]", body) or not re.search("[A-Za-z]", body):
        return 1.0
    places, size, n = np.array([_PLACES[kind][c] for c in body]), len(ENCODINGS[kind].letters), len(body)
    uneven = size / n * float((np.bincount(places) ** 2).sum()) - n
    spread = math.sqrt(2 * (size - 1) * (n - 1) / n)
    high = places >= size / 2
    more, less = int(high.sum()), int(n - high.sum())
    if not more or not less:
        return 1.0
    runs, expected = 1 + int((high[1:] != high[:-1]).sum()), 1 + 2 * more * less / n
    runs_spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    away = places - places.mean()
    serial = float((away[1:] * away[:-1]).sum() / max((away ** 2).sum(), 1e-9)) * math.sqrt(n) + 1 / math.sqrt(n)
    battery = (_tail((uneven - size + 1) / spread), 2 * _tail(abs(runs - expected) / runs_spread), 2 * _tail(abs(serial)))
    if min(battery) < LEAST_CHANCE:
        return 1.0
    excess = ENCODINGS[kind].excess
    even = _tail((size - 1 + excess * n - uneven) / (spread * math.sqrt(1 + 2 * excess)))
    if pairs is None:
        return even
    at = _PLACE_OF_BYTE[np.frombuffer(body.encode(), np.uint8)]
    likelier = -n * math.log(size) - math.log(len(ENCODINGS)) - float(pairs[np.r_[_OTHER, at[:-1]], at].sum())
    return min(1.0, 2 * min(even, math.exp(-max(likelier, 0.0))))


def known_secrets(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, where the value starts) of each secret of a known form, by start and kind."""
    found = [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    return sorted(found)


def _strength(chance: float) -> int:
    """A step of the ladder on which chances are counted; higher is less likely, and only a chance of 1 is at 0."""
    return 0 if chance >= 1 else min(max(int(-2 * math.log(max(chance, 1e-60))), 1), 250)


def random_strings(text: str, known: list[tuple[int, int, int, int]], pairs: np.ndarray | None = None) -> list[tuple[int, int, int, int]]:
    """(start, end, length class, strength) of the long runs that no known secret touches."""
    found, next_known, covered = [], 0, 0
    for m in _RUN.finditer(text):
        while next_known < len(known) and known[next_known][0] < m.end():
            covered = max(covered, known[next_known][2])
            next_known += 1
        if covered <= m.start():
            found.append((m.start(), m.end(), len(m[0]).bit_length(), _strength(chance_if_ordinary(m[0], pairs))))
    return found


def letter_pairs(docs: DataFrame) -> np.ndarray:
    """Log chances of each key character after each other one in the texts of ``docs``; the last row is for the first of a run.

    Known secrets and runs that pass as random are left out. Rare pairs lean on how
    common their second letter is.
    """
    size = _OTHER + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size * size, np.int64)
        for batch in batches:
            for text in batch["text"]:
                text = text.as_py() or ""
                known, parts, end = known_secrets(text), [], 0
                for start, stop in sorted([(k[0], k[2]) for k in known] + [(r[0], r[1]) for r in random_strings(text, known) if r[3]]):
                    parts.append(text[end:start])
                    end = max(end, stop)
                places = _PLACE_OF_BYTE[np.frombuffer(" ".join(["", *parts, text[end:]]).encode(), np.uint8)]
                counts += np.bincount(places[:-1] * size + places[1:], minlength=size * size)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["pair", "n"])

    counts = np.zeros(size * size)
    for r in docs.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[r.pair] = r.n
    follow = counts.reshape(size, size)[:, :_OTHER]
    common = (follow.sum(0) + 0.5) / (follow.sum() + 0.5 * _OTHER)
    return np.log((follow + 5 * common) / (follow.sum(1, keepdims=True) + 5))


def reported_strengths(docs: DataFrame, pairs: np.ndarray, false_share: float = FALSE_SHARE) -> dict[int, int]:
    """For each length class the least strength to report.

    All long runs of the corpus are counted by class and strength. A step is
    reported if the runs that chance alone would put there or higher are at most
    ``false_share`` of those found there. The counts fit in a small table however
    large the corpus is.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[int, int], int] = {}
        for batch in batches:
            for text in batch["text"]:
                text = text.as_py() or ""
                for _, _, kind, strength in random_strings(text, known_secrets(text), pairs):
                    counts[kind, strength] = counts.get((kind, strength), 0) + 1
        yield pa.RecordBatch.from_pylist([{"kind": k, "strength": s, "n": n} for (k, s), n in counts.items()],
                                         pa.schema([("kind", pa.int32()), ("strength", pa.int32()), ("n", pa.int64())]))

    counts = docs.select("text").mapInArrow(run, "kind int, strength int, n long").groupBy("kind", "strength").agg(F.sum("n").alias("n")).collect()
    out = {}
    for kind in {r.kind for r in counts}:
        steps = sorted(((r.strength, r.n) for r in counts if r.kind == kind), reverse=True)
        total, above = sum(n for _, n in steps), 0
        for strength, n in steps:
            above += n
            if total * math.exp(-strength / 2) <= false_share * above:
                out[kind] = strength
    return out


def secrets(text: str | None, strengths: dict[int, int], pairs: np.ndarray) -> list[tuple[int, int, int, int]]:
    """All secrets of a text as ``known_secrets`` gives them, random strings included."""
    text = text or ""
    known = known_secrets(text)
    return sorted(known + [(a, 3, b, a) for a, b, kind, strength in random_strings(text, known, pairs) if strength >= strengths.get(kind, 1 << 30)])


def _joined(found: list[tuple[int, int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in found)


def secret_spans(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its secrets.

    n_assign, n_access and n_hex count the known forms and n_random the strings
    that only the tests found; known_spans and spans list them as
    ``kind:start:end`` in characters. Null and empty texts have none. Repeated
    rows and null ids are kept. Other columns are ignored.
    """
    pairs = letter_pairs(docs)
    strengths = reported_strengths(docs, pairs, false_share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [secrets(t.as_py(), strengths, pairs) for t in batch["text"]]
            counts = [pa.array([sum(s[1] == k for s in row) for row in found], pa.int64()) for k in range(4)]
            known = pa.array([_joined([s for s in row if s[1] < 3]) for row in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *counts, known, pa.array(map(_joined, found), pa.string())],
                                             ["doc_id", "n_assign", "n_access", "n_hex", "n_random", "known_spans", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, n_random long, known_spans string, spans string")


def redact_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``docs`` with each secret's value replaced by PLACEHOLDER; n_chars follows if there is such a column.

    Names before a value stay. Texts without secrets, null ones too, are unchanged.
    """
    pairs = letter_pairs(docs)
    strengths = reported_strengths(docs, pairs, false_share)

    @arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            text, parts, end = text.as_py(), [], 0
            for _, _, stop, start in secrets(text, strengths, pairs):
                if stop > end:
                    parts += [text[end:max(start, end)], PLACEHOLDER if start >= end else ""]
                    end = stop
            out.append("".join([*parts, text[end:]]) if parts else text)
        return pa.array(out, pa.string())

    out = docs.withColumn("text", redacted("text"))
    return out.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars")) if "n_chars" in docs.columns else out
