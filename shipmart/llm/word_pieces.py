"""SentencePiece encoding by the highest total piece score, and decoding back to the exact text.

A word, with the spaces before it, never shares a piece with its neighbours, so
each distinct word is solved once. Sorted words are the depth-first walk of a
trie: what the last word has worked out for the prefix that both share is kept,
and only the rest is scored.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL = "piece_bpe_32k.model"
_WORD = re.compile(" *[^ ]+| +")
#: Characters of text that are split into words at a time, and words whose pieces are remembered.
_CHUNK_CHARS = 2_000_000
_KNOWN_WORDS = 500_000


def _log_chances(scores: dict[str, float]) -> dict[str, float]:
    """Scores that can be added up.

    Unigram models hold log chances. Models built by merging hold the negative
    rank of each merge; a piece's chance is then taken to fall as one over its rank.
    """
    if any(score != int(score) for score in scores.values()):
        return scores
    total = math.log(sum(1 / (1 - score) for score in scores.values()) or 1)
    return {piece: -math.log(1 - score) - total for piece, score in scores.items()}


@dataclass
class PieceModel:
    """Pieces with plain spaces for the model's space marks, their scores, and the ids of single bytes."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    texts: list[bytes]

    @classmethod
    def load(cls, proto: bytes) -> PieceModel:
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        names = [model.id_to_piece(i) for i in range(len(model))]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i) for i in range(len(model))]
        plain = {name.replace("▁", " "): i for i, name in enumerate(names) if not special[i]}
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        texts = [b"" if special[i] else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        for byte, i in enumerate(byte_ids):
            texts[i] = bytes([byte])
        return cls(_log_chances({piece: model.get_score(i) for piece, i in plain.items()}), plain, byte_ids, texts)

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """(word, ids) for each of the sorted ``words``; characters without a piece become bytes."""
        scores, longest, unknown = self.scores, max(map(len, self.scores), default=1), min(self.scores.values(), default=0) - 10
        best, back, last = [0.0], [0], ""
        for word in words:
            shared, most = 0, min(len(word), len(last))
            while shared < most and word[shared] == last[shared]:
                shared += 1
            del best[shared + 1:], back[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                top, start = best[end - 1] + scores.get(word[end - 1:end], unknown), end - 1
                for i in range(max(0, end - longest), end - 1):
                    score = scores.get(word[i:end])
                    if score is not None and best[i] + score > top:
                        top, start = best[i] + score, i
                best.append(top)
                back.append(start)
            last, ids, end = word, [], len(word)
            while end:
                piece = word[back[end]:end]
                ids += [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in reversed(piece.encode())]
                end = back[end]
            yield word, ids[::-1]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")[1:]


def _encoded(texts: list[str], model: PieceModel, known: dict[str, bytes]) -> Iterator[np.ndarray]:
    """Ids of each text; ``known`` remembers words between calls and is emptied when it is full."""
    words = [_WORD.findall(" " + text) if text else [] for text in texts]
    if len(known) > _KNOWN_WORDS:
        known.clear()
    for word, ids in model.segment(sorted(set().union(*words).difference(known))):
        known[word] = np.array(ids, np.int32).tobytes()
    for row in words:
        yield np.frombuffer(b"".join(map(known.__getitem__, row)), np.int32)


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size > _CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    yield chunk


def encode_texts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, token_ids, n_tokens, restored) for each row of ``docs`` (doc_id, text).

    Whole texts are encoded, then decoded again; restored says whether that gave
    the text back. Null and empty texts have no tokens. Repeated rows and null ids
    are kept; other columns are ignored. ``model_path`` defaults to MODEL in the
    folder that TOKENIZER_DIR names.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        proto = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = PieceModel.load(proto), {}
        for batch in batches:
            done = 0
            for texts in _chunks([text or "" for text in batch["text"].to_pylist()]):
                ids = list(_encoded(texts, model, known))
                restored = [model.decode(i.tolist()) == text for i, text in zip(ids, texts)]
                lengths = np.array([0, *map(len, ids)])
                tokens = pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(done, len(texts)), tokens, pa.array(lengths[1:], pa.int64()), pa.array(restored, pa.bool_())],
                                                 ["doc_id", "token_ids", "n_tokens", "restored"])
                done += len(texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, token_ids array<int>, n_tokens long, restored boolean")
