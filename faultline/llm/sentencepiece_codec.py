"""Encode texts to pieces of a SentencePiece vocabulary, and decode them exactly.

An Aho-Corasick automaton over all pieces reads a text once. At each position it reports every piece
that ends there, and each report relaxes the best score of that position, so the best segmentation is
known when the text ends. Characters without a piece become their UTF-8 bytes. The segmentation is the
most probable one. A vocabulary of merged pairs has the order of merges instead of log-probabilities; it
gets them from that order, so its ids can differ from those of merging, but decode to the same text.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from faultline.llm.storage import by_text

SPACE = "▁"
# Segmentations of this many different words are remembered by each task.
REMEMBERED_WORDS = 400_000
_UNREACHED = -math.inf


def log_frequency(rank: float, size: int) -> float:
    """The log-probability of the piece with this rank among ``size``, by Zipf's law."""
    return -math.log(min(rank, size) + 1) - math.log(math.log(size) + 0.6)


class Codec:
    """A vocabulary: ``encode`` and ``decode`` are exact inverses for every text."""

    def __init__(self, pieces: list[tuple[str, float]], byte_ids: list[int]):
        """``pieces``: text and score by id, the text empty if the id is never used for a text."""
        self.pieces, self.byte_ids = pieces, byte_ids
        self._prepare()

    @classmethod
    def from_file(cls, model_file: str | None = None) -> Codec:
        """Read a model file; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names."""
        path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
        ids = range(model.get_piece_size())
        pieces = [("" if any(f(i) for f in special) else model.id_to_piece(i), model.get_score(i)) for i in ids]
        if all(score == int(score) for _, score in pieces):
            pieces = [(piece, log_frequency(-score, len(pieces))) for piece, score in pieces]
        return cls(pieces, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "byte_ids": self.byte_ids}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def _prepare(self) -> None:
        self._automaton = ahocorasick.Automaton()
        for i, (piece, score) in enumerate(self.pieces):
            if piece:
                self._automaton.add_word(piece, (len(piece), score, i))
        self._automaton.make_automaton()
        # Below every piece, so bytes stand only for characters that no piece has.
        self._bytes_score = min((score for piece, score in self.pieces if piece), default=0.0) - 10
        self._bytes = [piece.replace(SPACE, " ").encode() for piece, _ in self.pieces]
        for b, i in enumerate(self.byte_ids):
            self._bytes[i] = bytes([b])
        # No piece spans the start of a word, so words can be segmented one by one.
        inner = any(SPACE in piece.lstrip(SPACE) or ("\n" in piece and piece != "\n") for piece, _ in self.pieces)
        self._words = re.compile(r"(?s).+" if inner else f"{SPACE}*[^{SPACE}\n]+|\n|{SPACE}+")
        self._known = _Remembered(self.segment)

    def segment(self, text: str) -> tuple[int, ...]:
        """Ids of the best segmentation of a text whose spaces are written as the space piece."""
        size = len(text)
        best, start, ids = [0.0] + [_UNREACHED] * size, [0] * (size + 1), [-1] * (size + 1)
        reached = 0
        for last, (length, score, piece) in self._automaton.iter(text):
            end = last + 1
            while reached < last:  # a character that no piece has becomes bytes
                reached += 1
                if best[reached] == _UNREACHED:
                    best[reached], start[reached] = best[reached - 1] + self._bytes_score, reached - 1
            total = best[end - length] + score
            if total > best[end]:
                best[end], start[end], ids[end] = total, end - length, piece
        for end in range(reached + 1, size + 1):
            if best[end] == _UNREACHED:
                best[end], start[end] = best[end - 1] + self._bytes_score, end - 1
        found: list[int] = []
        while size:
            if ids[size] >= 0:
                found.append(ids[size])
            else:
                found += self._as_bytes(text[start[size]:size])[::-1]
            size = start[size]
        return tuple(reversed(found))

    def _as_bytes(self, text: str) -> list[int]:
        return [self.byte_ids[b] for b in text.encode("utf-8", "surrogatepass")]

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; null and the empty text have none."""
        if not text:
            return np.zeros(0, np.int32)
        parts = []
        for i, part in enumerate(text.split(SPACE)):  # the space piece itself, met in a text, is kept as bytes
            parts.append(self._as_bytes(SPACE) if i else ())
            marked = part.replace(" ", SPACE) if i else SPACE + part.replace(" ", SPACE)
            parts.extend(map(self._known.__getitem__, self._words.findall(marked)))
        self._known.trim()
        return np.fromiter(chain.from_iterable(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded."""
        return b"".join(map(self._bytes.__getitem__, ids))[1:].decode("utf-8", "surrogatepass")


class _Remembered(dict):
    """Results of a function by argument. When there are too many, those not used lately are forgotten."""

    def __init__(self, function):
        super().__init__()
        self._function, self._older = function, {}

    def __missing__(self, key: str) -> tuple[int, ...]:
        value = self[key] = self._older.get(key) or self._function(key)
        return value

    def trim(self) -> None:
        if len(self) > REMEMBERED_WORDS // 2:
            self._older = dict(self)
            self.clear()


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``token_ids`` and ``exact`` (they decode to the text) for every row.

    Whole texts are encoded; null counts as empty and has no ids. Rows that repeat are encoded alike,
    other columns are ignored, and no rows give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            ids = [own.encode(t) for t in texts]
            counts = [len(x) for x in ids]
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()),
                                             pa.array(np.concatenate([np.zeros(0, np.int32), *ids]), pa.int32()))
            exact = [own.decode(x.tolist()) == t for x, t in zip(ids, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), lists, pa.array(exact, pa.bool_())],
                ["doc_id", "n_tokens", "token_ids", "exact"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return by_text(docs).select("doc_id", "text").mapInArrow(
        encoded, f"doc_id {kind}, n_tokens long, token_ids array<int>, exact boolean")


def decode(encoded: DataFrame, codec: Codec) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``token_ids``; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(codec)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.decode(ids or []) for ids in batch["token_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(decoded, f"doc_id {kind}, text string")
