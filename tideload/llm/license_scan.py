"""Find licence wording in texts by templates with optional and replaceable regions.

In a template, ``[...]`` holds words that may be missing, ``<name:n>`` stands for up to ``n`` words of
any kind, and ``<#:n>`` for up to ``n`` numbers.  All other words are mandatory.  Each template is compiled to an automaton over
words, which accepts a place in a text only if the mandatory wording there matches exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence by themselves.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

#: Notices and licence texts. A template starts with mandatory words.
TEMPLATES = {
    "gpl-2": ["gnu general public license [as published by the free software foundation] [either] version 2"],
    "gpl-3": ["gnu general public license [as published by the free software foundation] [either] version 3"],
    "lgpl-2.1": ["gnu lesser general public license [as published by the free software foundation] [either] version 2 1"],
    "lgpl-3": ["gnu lesser general public license [as published by the free software foundation] [either] version 3"],
    "mpl-2": ["mozilla public license [v] [version] 2 0"],
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy of <subject:12> to deal in "
        "<subject:8> without restriction including without limitation the rights to use copy modify merge publish "
        "distribute sublicense and or sell copies of <subject:8> and to permit persons to whom <subject:8> is "
        "furnished to do so [subject to the following conditions]",
    ],
    "isc": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is "
        "hereby granted [provided that the above copyright notice and this permission notice appear in all copies]",
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met",
    ],
    "apache-2": ["licensed under the apache license version 2 0 [the license] [you may not use <file:6> except in "
                 "compliance with the license]"],
    "cc-by": ["creative commons attribution <#:2> [international] [unported] [public] license"],
    "cc-by-sa": ["creative commons attribution sharealike <#:2> [international] [unported] [public] license",
                 "creative commons attribution share alike <#:2> [international] [unported] [public] license"],
    "cc-by-nd": ["creative commons attribution noderivatives <#:2> [international] [unported] [public] license",
                 "creative commons attribution no derivatives <#:2> [international] [unported] [public] license",
                 "creative commons attribution noderivs <#:2> [international] [unported] [public] license"],
    "cc-by-nc": ["creative commons attribution noncommercial <#:2> [international] [unported] [public] license",
                 "creative commons attribution non commercial <#:2> [international] [unported] [public] license"],
    "cc-by-nc-sa": ["creative commons attribution noncommercial sharealike <#:2> [international] [unported] [public] license",
                    "creative commons attribution non commercial share alike <#:2> [international] [unported] [public] license"],
    "cc-by-nc-nd": ["creative commons attribution noncommercial noderivatives <#:2> [international] [unported] [public] license",
                    "creative commons attribution non commercial no derivatives <#:2> [international] [unported] [public] license",
                    "creative commons attribution noncommercial noderivs <#:2> [international] [unported] [public] license"],
}

_NOT_IN_WORDS = bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122))
_TO_BLANK = bytes.maketrans(_NOT_IN_WORDS, b" " * len(_NOT_IN_WORDS))
_PARTS = re.compile(r"\[[^\]]*\]|<[^>:]*:\d+>|[^\s\[<]+")


@dataclass
class Automaton:
    """States in a row: ``words[i]`` leads from ``i`` to ``i + 1`` (None: any word, ``#``: a number), ``skips[i]`` leads on for free."""

    label: str
    start: bytes
    words: list[bytes | None]
    skips: dict[int, list[int]]

    def match(self, text: list[bytes], at: int) -> int | None:
        """End of the longest match that starts at word ``at``."""
        states, end = self._reached({0}), None
        while states:
            if len(self.words) in states:
                end = at
            if at == len(text):
                break
            fitting = (None, text[at], b"#") if text[at].isdigit() else (None, text[at])
            states = self._reached({s + 1 for s in states if s < len(self.words) and self.words[s] in fitting})
            at += 1
        return end

    def _reached(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for s in self.skips.get(todo.pop(), ()):
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return states


def compile_template(label: str, template: str) -> Automaton:
    words: list[bytes | None] = []
    skips: dict[int, list[int]] = {}
    first = None
    for part in _PARTS.findall(template):
        if part[0] == "[":
            inner = compile_template(label, part[1:-1])
            for s, to in inner.skips.items():
                skips.setdefault(len(words) + s, []).extend(len(words) + t for t in to)
            skips.setdefault(len(words), []).append(len(words) + len(inner.words))
            first = first or len(words)
            words += inner.words
        elif part[0] == "<":
            first = first or len(words)
            most = int(part.rstrip(">").rpartition(":")[2])
            for k in range(most):
                skips.setdefault(len(words) + k, []).append(len(words) + most)
            words += [b"#" if part[1] == "#" else None] * most
        else:
            words.append(part.encode())
    start = b" ".join(w for w in words[:first or len(words)] if w)
    return Automaton(label, start, words, skips)


def text_words(text: str | None) -> list[bytes]:
    """Words of a text: runs of digits, letters a to z (A to Z are lower-cased) and characters beyond ASCII."""
    return (text or "").encode().lower().translate(_TO_BLANK).split()


def _places(line: bytes, phrase: bytes) -> Iterator[int]:
    """Word positions at which a phrase stands in a line of words with a space around each."""
    phrase, at, before, n_words = b" " + phrase + b" ", -1, 0, 0
    while (at := line.find(phrase, at + 1)) >= 0:
        n_words += line.count(b" ", before, at)
        before = at
        yield n_words


def license_matches(words: list[bytes], phrases: dict[str, str], automata: list[Automaton]) -> list[tuple]:
    """``(label, first word, word after the last, whether a phrase)`` for every match."""
    line, found = b" " + b" ".join(words) + b" ", []
    for label, phrase in phrases.items():
        found += [(label, at, at + phrase.count(" ") + 1, True) for at in _places(line, phrase.encode())]
    for a in automata:
        ends = ((at, a.match(words, at)) for at in _places(line, a.start))
        found += [(a.label, at, end, False) for at, end in ends if end is not None]
    return found


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``matches`` of every whole text; a null text counts as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [compile_template(label, t) for label, texts in templates.items() for t in texts]
        kind = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("phrase", pa.bool_())]))
        for batch in batches:
            counts, matches = [], []
            for text in batch.column(1):
                words = text_words(text.as_py())
                counts.append(len(words))
                matches.append([dict(zip(("label", "first", "end", "phrase"), m))
                                for m in license_matches(words, phrases, automata)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(matches, kind)], names=["doc_id", "n_words", "matches"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_words long, matches array<struct<label: string, first: long, end: long, phrase: boolean>>")


def license_labels(scanned: DataFrame) -> DataFrame:
    """Labels of each scanned document; ``score`` is the share of its words that stand in licence wording."""
    return scanned.selectExpr(
        "doc_id", "n_words", "matches",
        "filter(matches, m -> m.phrase) AS base",
        # Ends of matches in order of their starts: each adds the words that no earlier match holds.
        """aggregate(array_sort(transform(matches, m -> named_struct('first', m.first, 'end', m.end))),
             named_struct('words', 0L, 'to', 0L),
             (s, m) -> named_struct('words', s.words + greatest(0L, m.end - greatest(m.first, s.to)),
                                    'to', greatest(s.to, m.end)),
             s -> s.words) AS covered""",
    ).selectExpr(
        "doc_id", "n_words", "cast(size(base) as long) AS n_base",
        "array_min(base.first) AS first_word", "array_max(base.first) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "cast(covered / greatest(n_words, 1L) as double) AS score")
