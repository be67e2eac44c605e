"""SentencePiece ids of merge-type models by backtracking over longest matches.

Merging symbol pairs by score ends in the one sequence of pieces whose neighbours stay apart when
their joined text is merged again.  So pieces are taken greedily, longest first; where a neighbour
does not fit, a shorter piece is tried, and positions from which nothing fitted are remembered.
"""

from __future__ import annotations

import re
import string
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from operator import add

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLANK = "▁"
_NEVER = float("-inf")


class PieceEncoder:
    """Ids of whole texts, equal to the library's ``encode(text)`` without sampling.

    The word cache starts anew beyond ``max_words`` words.
    """

    def __init__(self, model_file: str, max_words: int = 600_000):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self._id = {model.id_to_piece(i): i for i in ids}
        self._score = {model.id_to_piece(i): model.get_score(i) for i in ids}
        self._byte = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Matched from the end, so that each hit names the piece that starts at its last letter.
        self._ends = ahocorasick.Automaton()
        for piece in self._id:
            self._ends.add_word(piece[::-1], len(piece))
        self._ends.make_automaton()
        self._neighbours = {p[i:i + 2] for p in self._id for i in range(len(p) - 1)}
        # Marks, and whatever pieces join to them, never merge with the other characters.
        marks = set(string.punctuation + "\n")
        while more := {c for pair in self._neighbours if not marks.isdisjoint(pair) for c in pair} - marks - {_BLANK}:
            marks |= more
        held = re.escape("".join(sorted(marks)))
        words_apart = not any(b == _BLANK != a for a, b in self._neighbours)
        self._split = re.compile(
            f"{_BLANK}*[^{_BLANK}{held}]+|{_BLANK}*[{held}]+|{_BLANK}+" if words_apart else "(?s:.+)").findall
        self._shorter = {p: next((n for n in range(len(p) - 1, 0, -1) if p[:n] in self._id), 0) for p in self._id}
        self._fits: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self._words: dict[str, bytes] = {}
        self._max_words = max_words

    def _merged(self, text: str) -> list[str]:
        parts, score = list(text), self._score.get
        scores = [score(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > _NEVER:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], _NEVER)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], _NEVER)
        return parts

    def _fit(self, left: str, right: str) -> bool:
        """Whether the two pieces stay apart, and whole, when their text is merged anew."""
        fit = self._fits[left][right] = self._merged(left + right) == ([left, right] if left else [right])
        return fit

    def _pieces(self, text: str) -> list[str]:
        """Pieces of a text whose every character is in the vocabulary."""
        n = len(text)
        # Hits at one place come longest first, and the last entry of a key stays.
        longest = dict(reversed(list(self._ends.iter(text[::-1]))))
        open_at = bytearray(b"\1") * (n + 1)
        taken: list[str] = []
        shorter = self._shorter
        at, length = 0, longest[n - 1]
        while at < n:
            left = taken[-1] if taken else ""
            fits = self._fits[left]
            while length:
                piece = text[at:at + length]
                if open_at[at + length]:
                    fit = fits.get(piece)
                    if self._fit(left, piece) if fit is None else fit:
                        break
                length = shorter[piece]
            if length:
                taken.append(piece)
                at += length
                length = longest[n - 1 - at] if at < n else 0
            else:
                open_at[at] = 0
                length = len(taken.pop())
                at -= length
        return taken

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word, cut where two characters are neighbours in no piece: nothing merges across."""
        cuts = [i for i, pair in enumerate(map(add, word, word[1:]), 1) if pair not in self._neighbours]
        ids: list[int] = []
        for start, end in zip([0, *cuts], [*cuts, len(word)]):
            part = word[start:end]
            if end - start > 1:
                ids += [self._id[p] for p in self._pieces(part)]
            elif part in self._id:
                ids.append(self._id[part])
            else:
                ids += [self._byte[b] for b in part.encode()]
        return array("i", ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Little-endian 32-bit ids; a null text counts as empty."""
        if not text:
            return b""
        spelled = _BLANK + text.replace(" ", _BLANK)
        words = self._split(spelled)
        known = self._words
        if len(known) > self._max_words:
            known.clear()
            self._fits.clear()
        for w in set(words).difference(known):
            known[w] = self._encode_word(w)
        return b"".join([known[w] for w in words])


@lru_cache(maxsize=1)
def shared_encoder(model_file: str) -> PieceEncoder:
    """One encoder for all tasks of a worker process."""
    return PieceEncoder(model_file)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text; a null or empty text has no ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                few = batch.slice(at, 256)
                ids = [encoder.encode(t) for t in few.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([few.column(0), lists], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, the library's decoding of ``ids``; null or no ids give the empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                few = batch.slice(at, 256)
                texts = [model.decode(i.as_py() or []) if i.is_valid else "" for i in few.column(1)]
                yield pa.RecordBatch.from_arrays([*few.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
