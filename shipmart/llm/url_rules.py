"""URL rules looked up in Bloom filter cascades.

A plain Bloom filter lets some unlisted keys through. Here every key that the
corpus can ask about is known, so those that slip through are encoded in a second
filter, the listed keys that this one wrongly matches in a third, and so on until
none is left. For all keys of the corpus the answer is then exact, and the
filters are small enough to go to every task: a page needs no join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipmart.llm.storage import store

#: (host, path, verdict): a rule holds for its host and all subdomains, for paths that start with its path.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
_LOWER = {upper: upper + 32 for upper in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path as written, the host's A-Z in lower case; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    end = next((i for i, c in enumerate(rest) if c in "/?#"), len(rest))
    path = rest[end:]
    return (rest[:end].translate(_LOWER), path[:next((i for i, c in enumerate(path) if c in "?#"), len(path))]) if found else ("", "")


def candidate_keys(host: str, path: str, lengths: list[int]) -> list[str]:
    """Every rule that could hold for a URL, longest first, then those with the longest host."""
    labels = host.split(".") if host else []
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    return sorted((h + path[:n] for h in hosts for n in lengths if n <= len(path)), key=len, reverse=True)


@dataclass
class Cascade:
    """Bloom filters of alternating meaning: odd ones hold listed keys, even ones the unlisted that got through."""

    levels: list[tuple[np.ndarray, int]] = field(default_factory=list)

    def places(self, key: str, level: int) -> list[int]:
        bits, hashes = self.levels[level]
        return bit_places(key, level, len(bits) * 64, hashes)

    def passes(self, key: str, level: int) -> bool:
        bits = self.levels[level][0]
        return all(int(bits[p >> 6]) >> (p & 63) & 1 for p in self.places(key, level))

    def __contains__(self, key: str) -> bool:
        depth = next((level for level in range(len(self.levels)) if not self.passes(key, level)), len(self.levels))
        return depth % 2 == 1


def bit_places(key: str, level: int, size: int, hashes: int) -> list[int]:
    value = xxhash.xxh3_128_intdigest(key.encode(), level)
    first, step = value >> 64, value & (1 << 64) - 1 | 1
    return [(first + i * step) % size for i in range(hashes)]


def _bits(keys: DataFrame, level: int, words: int, hashes: int) -> np.ndarray:
    """The filter of all ``keys``, joined from what each task sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [p for key in batch["key"].to_pylist() for p in bit_places(key, level, words * 64, hashes)]
            at = np.array(places, np.uint64)
            yield pa.RecordBatch.from_pydict({"word": (at >> np.uint64(6)).astype(np.int64), "bits": (np.uint64(1) << (at & np.uint64(63))).view(np.int64)})

    bits = np.zeros(words, np.uint64)
    set_ = keys.select("key").mapInArrow(run, "word long, bits long").groupBy("word").agg(F.expr("bit_or(bits)").alias("bits")).toArrow()
    bits[set_["word"].to_numpy()] = set_["bits"].to_numpy().view(np.uint64)
    return bits


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Encode the keys of ``listed`` so that lookups are exact for every key of ``universe``.

    Both have one column, key, without nulls. The first filter is sized so that
    about as many unlisted keys pass as are listed; together the filters take a
    few bytes per listed key, however large the universe is.
    """
    cascade = Cascade()
    inside = store(listed.select("key").distinct(), "listed-keys")
    outside = store(universe.select("key").distinct().join(inside, "key", "left_anti"), "other-keys")
    n, others = inside.count(), outside.count()
    while n:
        chance = min(0.5, n / max(others, 1)) if not cascade.levels else 0.5
        hashes = max(1, round(-math.log2(chance)))
        level, words = len(cascade.levels), math.ceil(n * hashes / math.log(2) / 64) + 1
        cascade.levels.append((_bits(inside, level, words, hashes), hashes))

        def passed(batches: Iterator[pa.RecordBatch], level: int = level) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([cascade.passes(key, level) for key in batch["key"].to_pylist()], pa.bool_()))

        inside, outside = store(outside.mapInArrow(passed, "key string"), "passed-keys"), inside
        n, others = inside.count(), n
    return cascade


def default_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(RULES, "host string, path string, verdict string")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict for each row of ``pages`` (page_id, url).

    ``rules`` is (host, path, verdict), verdict being allow or block; rules with a
    null are ignored, and block wins if one is listed both ways. The longest rule
    that fits decides; without one, rule is null and the verdict ``otherwise``.
    Null URLs and those without ``://`` have an empty host and path and no rule.
    Repeated rows are kept; other columns are ignored.
    """
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IN ('allow', 'block')")
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"key": pa.array({k for url in batch["url"].to_pylist() for k in candidate_keys(*split_url(url), lengths)}, pa.string())})

    universe = store(pages.select("url").mapInArrow(candidates, "key string").distinct(), "candidate-keys")
    keys = rules.select(F.concat(F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path").alias("key"), "verdict")
    everything = universe.unionByName(keys.select("key"))
    lists = [(verdict, build_cascade(keys.where(F.col("verdict") == verdict), everything)) for verdict in ("block", "allow")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for url in batch["url"].to_pylist():
                host, path = split_url(url)
                found = next(((key, verdict) for key in candidate_keys(host, path, lengths) for verdict, cascade in lists if key in cascade), (None, otherwise))
                out.append((host, path, *found))
            yield pa.RecordBatch.from_arrays([batch["page_id"], *(pa.array(c, pa.string()) for c in (zip(*out) if out else [()] * 4))], ["page_id", "host", "path", "rule", "verdict"])

    return pages.select(F.col("page_id").cast("long"), "url").mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")
