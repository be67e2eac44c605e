"""Licence phrases against a word by word search, and licence names that differ in one word."""

import random
import re
import time

import pytest

from tests.llm.texts import LOWER, odd_documents
from tideload.llm import license_scan as scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
AUTOMATA = [scan.compile_template(label, t) for label, texts in scan.TEMPLATES.items() for t in texts]


def labels(text):
    return {m[0] for m in scan.license_matches(scan.text_words(text), scan.PHRASES, AUTOMATA)}


def test_phrases_equal_a_word_by_word_search(spark):
    rng = random.Random(5)
    vocabulary = "under the MIT license Apache License, version 2 cc by-nc by/nc é 漢".split()
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 400))) for _ in range(60)]
    texts += ["cc by nc by nc cc by nc", *(r.text for r in odd_documents(spark).collect())]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in scan.license_labels(scan.scan_licenses(docs)).collect():
        words = WORD.findall((texts[row.doc_id] or "").translate(LOWER))
        found = [(at, label) for label, phrase in scan.PHRASES.items() for at in range(len(words))
                 if words[at:at + len(phrase.split())] == phrase.split()]
        want = (len(words), len(found), min(found)[0] if found else None, max(found)[0] if found else None,
                ",".join(sorted({label for _, label in found})))
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == want
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


@pytest.mark.parametrize("name,label", [
    ("Attribution 4.0 International", "cc-by"), ("Attribution-ShareAlike 4.0 International", "cc-by-sa"),
    ("Attribution-NoDerivatives 4.0 International", "cc-by-nd"), ("Attribution-NonCommercial 4.0 International", "cc-by-nc"),
    ("Attribution-NonCommercial-ShareAlike 3.0 Unported", "cc-by-nc-sa"),
    ("Attribution-NonCommercial-NoDerivatives 4.0 International", "cc-by-nc-nd"),
])
def test_creative_commons_licences_are_told_apart(name, label):
    assert labels(f"This work is under a Creative Commons {name} License.") == {label}


def test_lesser_licences_are_told_apart():
    notice = "GNU Lesser General Public License as published by the Free Software Foundation; either version"
    assert labels(f"{notice} 2.1 of the License") == {"lgpl-2.1"} and labels(f"{notice} 3") == {"lgpl-3"}


def test_long_texts_full_of_phrases_take_seconds():
    start = time.process_time()
    assert len(scan.license_matches(scan.text_words("cc by nc " * 500_000), scan.PHRASES, AUTOMATA)) == 500_000
    assert time.process_time() - start < 20
