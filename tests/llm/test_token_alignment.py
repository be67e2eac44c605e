"""Alignment of two tokenizers against a plain merge of their token rows."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import no_documents, odd_documents
from tideload.llm import align
from tideload.llm.tokens import byte_letters

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def merged(a_bytes, b_bytes):
    """Linked index pairs and whether both tokens end there, one pair at a time."""
    links, i, j, a_end, b_end = [], 0, 0, 0, 0
    while i < len(a_bytes):
        ends = a_end + len(a_bytes[i]), b_end + len(b_bytes[j])
        links.append((i, j, ends[0] == ends[1]))
        if ends[0] <= ends[1]:
            i, a_end = i + 1, ends[0]
        if ends[1] <= ends[0]:
            j, b_end = j + 1, ends[1]
    return links


def plain_alignment(rows):
    import sentencepiece
    from tokenizers import Tokenizer

    a_file, b_file = files()
    library, model = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    library.encode_special_tokens = True
    letters, aligned, docs_with = byte_letters(), [], Counter()
    for doc_id, text in rows:
        encoded = library.encode(" " + (text or ""), add_special_tokens=False)
        a, b = encoded.ids, model.encode(text or "")
        a_bytes = [bytes(letters[c] for c in t) for t in encoded.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, model.id_to_piece(i)) for i in b)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            aligned.append((doc_id, [], [], []))
            continue
        links = merged(a_bytes, b_bytes)
        aligned.append((doc_id, a, b, links))
        docs_with.update({(a[i], b[j]) for i, j, _ in links})
    best = Counter()
    for (one, _), n in docs_with.items():
        best[one] = max(best[one], n)
    result = Counter()
    for doc_id, a, b, links in aligned:
        groups, i, j = [], 0, 0
        for end_i, end_j, cut in links:
            if cut:
                groups.append(",".join(map(str, a[i:end_i + 1])) + "|" + ",".join(map(str, b[j:end_j + 1])))
                i, j = end_i + 1, end_j + 1
        counts = [(docs_with[a[i], b[j]], best[a[i]]) for i, j, _ in links]
        result[doc_id, len(a), len(b), len(groups), len(links),
               sha256(";".join(groups).encode()).hexdigest() if groups else "",
               sum(n == most for n, most in counts), sum(n for n, _ in counts)] += 1
    return result


def test_alignment_equals_a_plain_merge(spark):
    docs = odd_documents(spark)
    want = plain_alignment([(r.doc_id, r.text) for r in docs.collect()])
    for common in (1 << 18, 20):  # all pairs looked up in every task, and most of them by a shuffle
        assert Counter(map(tuple, align.link_counts(docs, *files(), common).select(COLUMNS).collect())) == want
    assert align.link_counts(no_documents(spark), *files()).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.tuples(st.booleans(), st.booleans()), min_size=1, max_size=30), min_size=1, max_size=6),
       st.integers(1, 9))
def test_lanes_link_what_a_plain_merge_links(documents, lane):
    a_ends, b_ends, starts, want, at = [], [], [], [], 0
    for cuts in documents:
        cuts = [*cuts, (True, True)]
        ends = [[at + i + 1 for i, cut in enumerate(cuts) if cut[side]] for side in (0, 1)]
        sizes = [[b"x" * n for n in np.diff([at, *e])] for e in ends]
        want += [(i + len(a_ends), j + len(b_ends), cut) for i, j, cut in merged(*sizes)]
        starts.append(len(a_ends))
        a_ends, b_ends, at = a_ends + ends[0], b_ends + ends[1], at + len(cuts)
    got = align.merge_in_lockstep(np.array(a_ends), np.array(b_ends), np.array(starts), lane)
    assert sorted(zip(*(c.tolist() for c in got))) == sorted(want)
