"""Token ids of whole texts, equal to those of the ``tokenizers`` library, for its two kinds of byte-level BPE.

A vocabulary whose ids rise in the order of its merges is a table of ranks, which ``tiktoken`` merges
several times faster than the library.  Texts that need more than the table, such as those with a
special token's string, go to the library itself.  Ids travel as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import regex
import tiktoken

_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_SPACED_WORDS = _CONTRACTIONS + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BARE_WORDS = _CONTRACTIONS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Stands for the end of a word in the table of ranks, and in texts encoded by it.
_WORD_END = "\0"
_APART = rf"{_WORD_END}\g<0>{_WORD_END}"
#: Letters whose lower case depends on more than the letter, characters that are blank to Python only, and
#: code points without a character, which the library's Unicode version may count as letters.
_UNLIKE_LIBRARY = regex.compile(r"[Σİ\x1c-\x1f\p{Cn}\p{Co}]")


def byte_letters() -> dict[str, int]:
    """The byte each letter of a byte-level vocabulary stands for: printable ones themselves, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(tokenizer_file: str) -> dict[int, bytes]:
    """The bytes every id of a byte-level vocabulary stands for, special tokens left out; word ends as a zero byte."""
    with open(tokenizer_file, encoding="utf-8") as f:
        settings = json.load(f)
    model, letters = settings["model"], byte_letters()
    suffix = model["end_of_word_suffix"] or ""
    special = {t["id"] for t in settings["added_tokens"]}
    ids = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    if ids != sorted(ids) or min(ids) < 256:
        raise ValueError(f"ids of {tokenizer_file} don't rise in the order of its merges")

    def spelled(token: str) -> bytes:
        ends = bool(suffix) and token.endswith(suffix)
        return bytes(letters[c] for c in (token[:-len(suffix)] if ends else token)) + _WORD_END.encode() * ends

    return {i: spelled(token) for token, i in model["vocab"].items() if i not in special}


class TextEncoder:
    """Encodes texts to ids; equal to the library's ``encode(text, add_special_tokens=False)``.

    With ``special_as_text``, special tokens' strings inside a text count as ordinary text.
    """

    def __init__(self, tokenizer_file: str, special_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(tokenizer_file)
        self._library.encode_special_tokens = special_as_text
        added = self._library.get_added_tokens_decoder().values()
        self._special = [] if special_as_text else [t.content for t in added]
        ranks = {spelling: i for i, spelling in token_bytes(tokenizer_file).items()}
        with open(tokenizer_file, encoding="utf-8") as f:
            settings = json.load(f)
        self._marks_ends = bool(settings["model"]["end_of_word_suffix"])
        pattern = f"[^{_WORD_END}]+{_WORD_END}" if self._marks_ends else _SPACED_WORDS
        if (_BARE_WORDS if self._marks_ends else "ByteLevel") not in json.dumps(
                settings["pre_tokenizer"]).replace("\\\\", "\\"):
            raise ValueError(f"{tokenizer_file} splits texts in an unknown way")
        self._ranks = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._marks = regex.compile(_CONTRACTIONS + r"|[\p{N}]|[^\s\p{L}\p{N}]+").sub

    def _by_library(self, text: str) -> bool:
        if any(s in text for s in self._special):
            return True
        return self._marks_ends and (
            _WORD_END in text or _UNLIKE_LIBRARY.search(text) is not None or not is_normalized("NFC", text))

    def encode_one(self, text: str) -> list[int]:
        if self._by_library(text):
            return self._library.encode(text, add_special_tokens=False).ids
        if self._marks_ends:
            # What lies between words is never part of one; empty words have no ids.
            text = _WORD_END.join([*self._marks(_APART, text.lower()).split(), ""])
        return self._ranks.encode_ordinary(text)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Each text's ids as bytes; a null text counts as empty."""
        return [np.array(self.encode_one(text or ""), "<u4").tobytes() for text in texts]


@lru_cache(maxsize=2)
def shared_encoder(tokenizer_file: str, special_as_text: bool = False) -> TextEncoder:
    """One encoder for all tasks of a worker process: the file is read once."""
    return TextEncoder(tokenizer_file, special_as_text)
