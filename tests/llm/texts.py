"""Small made-up tables with the odd rows that every operator must take."""

from __future__ import annotations

import random

DOC_SCHEMA = "doc_id long, text string, lang string, n_chars long, id long, digest string, length int, task string, row string, label int"


def words(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghij", k=chosen.randint(2, 7))) for _ in range(n))


def odd_texts() -> list[tuple[int | None, str | None]]:
    base = words(1, 120)
    rows = [(i, words(100 + i, 40)) for i in range(2, 12)]
    rows += [(20, base), (21, base), (22, base.replace(" ", "  ", 1)), (23, base + " end"), (24, words(5, 30) + " " + base[:300] + " " + words(6, 30))]
    rows += [(30, None), (31, ""), (32, " \n\t "), (33, "Ünïcödé 你好 ▁ <|endoftext|>"), (34, "a" * 3000), (35, "a b " * 9000)]
    return rows + [(40, words(7, 50)), (40, words(7, 50)), (None, words(8, 50)), (None, None)]


def documents(spark, rows=None):
    """The rows with extra columns whose names clash with those that operators use inside."""
    rows = odd_texts() if rows is None else rows
    return spark.createDataFrame([(i, t, "en", len(t) if t is not None else None, 7, "x", 1, "t", "r", 0) for i, t in rows], DOC_SCHEMA).repartition(3)
