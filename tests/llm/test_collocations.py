"""Collocations against plain counting of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.texts import LOWER, no_documents, odd_documents
from tideload.llm import collocations


def plain_collocations(rows, max_words, min_count, top):
    counts, n_words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n_words[lang or "und"] += len(words)
            for k in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        absorbed = {p[i:i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                    if 100 * a >= 50 * f[p[i:i + k]]}
        rows = []
        for p in candidates.keys() - absorbed:
            a = f[p]
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i, p.decode(), -a, l, r, n_words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("max_words", [2, 3, 4])
def test_phrases_equal_plain_counts(spark, max_words):
    rng = random.Random(max_words)
    vocabulary = ["The", "the", "of", "é", "漢字", "a\x0bb", "x", "yy", "z-z", "\x1c", "und"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) + rng.choice(["", ".", "!?", "\t,"]) for _ in range(150)]
    rows = [(rng.choice(["en", "xx", None]), t) for t in texts]
    rows += [(r.lang, r.text) for r in odd_documents(spark).collect()]
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = collocations.collocations(docs, max_words, min_count=4, top=40)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, max_words, 4, 40)


def test_blocks_are_recoded_one_at_a_time(spark):
    docs = spark.createDataFrame([("en", "a b a c")] * 40, "lang string, text string").repartition(4)
    blocks = collocations.word_blocks(docs, block_words=5).localCheckpoint()
    entries = blocks.select("block", F.inline("words"))
    ranks = spark.createDataFrame([("a", 7), ("c", 9)], "word string, id long")
    units = collocations.recode(blocks, entries.join(ranks, "word"), collocations._word_keys)
    # Lists of all blocks of a task would be held in its memory together.
    assert "collect_list" not in units._jdf.queryExecution().toString()
    rows = units.collect()
    assert len(rows) == 40
    assert all(r.ids == [7, 9] and np.frombuffer(r.codes, "<i4").tolist() == [0, -1, 0, 1, -1] for r in rows)


def test_no_documents_have_no_phrases(spark):
    assert collocations.collocations(no_documents(spark)).count() == 0


def test_scores_of_huge_counts_are_exact(spark):
    a, l, r = 9_007_199_254_740_993, 9_007_199_254_740_995, 9_007_199_254_741_001
    row = spark.createDataFrame([(a, [l, a], [r, a])], "n long, heads array<long>, tails array<long>")
    assert collocations._scored(row, 2).first().cut.score == 1_000_000 * a * a // (l * r)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=300), st.sampled_from([3, 8, 64]))
def test_tiles_count_every_pair(pairs, side):
    left, right = (np.array([p[i] for p in pairs], np.int64) for i in (0, 1))
    keys, times = collocations.count_cells(left, right, 41, side)
    assert dict(zip(keys.tolist(), times.tolist())) == Counter(a * 41 + b for a, b in pairs)
    assert len(set(keys.tolist())) == len(keys)


def test_blocks_are_recoded_once_however_long_their_phrases(spark, monkeypatch):
    calls, recode = [], collocations.recode
    monkeypatch.setattr(collocations, "recode", lambda *args: calls.append(args) or recode(*args))
    docs = spark.createDataFrame([("en", "a b c d")] * 10, "lang string, text string")
    tables, _ = collocations.frequent_phrases(docs, max_words=4)
    assert [sorted(" ".join(r.words) for r in t.collect()) for t in tables] == [
        ["a", "b", "c", "d"], ["a b", "b c", "c d"], ["a b c", "b c d"], ["a b c d"]]
    assert len(calls) == 1


@pytest.mark.parametrize("size", [5, 1 << 40])
def test_runs_are_counted_for_any_number_of_codes(size):
    codes = np.array([0, 1, 2, -1, 0, 1, 2, 4, -1, 3], "<i4")
    parts, times = collocations.count_runs(codes, size, 3)
    assert dict(zip(zip(*(part.tolist() for part in parts)), times.tolist())) == {(0, 1, 2): 2, (1, 2, 4): 1}


@pytest.mark.parametrize("alike", [False, True])
def test_counts_add_up_where_different_phrases_share_a_number(monkeypatch, alike):
    if alike:
        monkeypatch.setattr(collocations, "_mixed", lambda words: np.zeros(words.shape[1], np.uint64))
    words = np.array([[1, 2, 1, 2, 1], [5, 5, 5, 5, 6]])
    found, times = collocations.add_equal(words, np.array([1, 10, 100, 1000, 10000]))
    assert dict(zip(zip(*found.tolist()), times.tolist())) == {(1, 5): 101, (2, 5): 1010, (1, 6): 10000}
