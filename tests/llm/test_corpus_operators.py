import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.llm.texts import LOWER, near_copies, no_documents, odd_documents
from tideload.io import read_table
from tideload.llm import (chat_format, components, embedding_dedup, id_store, license_scan, near_dedup, packing,
                          piece_encoding, quality_classifier, quality_rules, sharding)
from tideload.llm.tokens import TextEncoder
from tideload.settings import new_work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXT = st.text(st.sampled_from(" \n\tabAB'.,%12éÉ漢▁🙂\x1c\x85́ΣİﬁTthe"), max_size=40)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name, text):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer(name))
    return library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("special_as_text", [False, True])
def test_ids_equal_the_library(name, special_as_text):
    encoder = TextEncoder(tokenizer(name), special_as_text)

    @settings(max_examples=400, deadline=None)
    @given(st.one_of(TEXT, st.lists(st.sampled_from(["<|endoftext|>", "<|startoftext|>", "<|", " a", "B's"])).map("".join)))
    def check(text):
        want = encoder._library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == want

    check()


def test_pieces_equal_the_library():
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    encoder = piece_encoding.PieceEncoder(tokenizer("piece_bpe_32k.model"), max_words=50)

    @settings(max_examples=600, deadline=None)
    @given(st.one_of(TEXT, st.text(max_size=20), st.text(st.sampled_from("aeinorst "), max_size=40)))
    def check(text):
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == model.encode(text)

    check()


def test_pieces_of_odd_documents_decode_to_their_text(spark):
    docs = odd_documents(spark)
    model = tokenizer("piece_bpe_32k.model")
    got = piece_encoding.decode_pieces(piece_encoding.encode_pieces(docs, model), model).collect()
    want = Counter((r.doc_id, (r.text or "").replace("▁", " ")) for r in docs.collect())
    assert Counter((r.doc_id, r.text) for r in got) == want
    assert piece_encoding.encode_pieces(no_documents(spark), model).count() == 0


def test_packing_places_every_id_once(spark):
    docs = odd_documents(spark)
    rows = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), capacity=512).collect()
    ids = {r.doc_id: library_ids("byte_bpe_50k.json", r.text) + [1] for r in docs.where("doc_id is not null").collect()}
    held = Counter(r.doc_id for r in docs.collect())
    for doc_id, want in ids.items():
        pieces = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc_id)
        expected = [(s, len(want[s:s + 512]), zlib.crc32(np.array(want[s:s + 512], "<u4").tobytes()))
                    for s in range(0, len(want), 512)]
        assert pieces == sorted(expected * held[doc_id])
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 512
    assert sorted(sequences) == list(range(len(sequences)))
    assert packing.pack_documents(no_documents(spark), tokenizer("byte_bpe_50k.json")).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 500), max_size=30))
def test_patterns_hold_exactly_the_histogram(histogram):
    plan = packing.plan_patterns(histogram, 64)
    held = Counter()
    for n, pattern in plan:
        assert n > 0 and sum(c * k for c, k in pattern.items()) <= 64
        held.update({c: n * k for c, k in pattern.items()})
    assert held == Counter(histogram)


def test_id_store_round_trip(spark):
    docs, folder = odd_documents(spark), new_work_dir(spark, "ids")
    id_store.write_ids(docs, folder, tokenizer("word_bpe_49k.json"), block_bytes=300)
    rows = sorted(id_store.read_ids(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i))
    texts, at = {r.doc_id: r.text for r in docs.collect()}, 0
    for r in rows:
        assert r.start == at
        at += len(r.ids) // 4
        if r.doc_id is not None:
            assert np.frombuffer(r.ids, "<u4").tolist() == library_ids("word_bpe_49k.json", texts[r.doc_id]) + [1]
    some = id_store.read_ids(spark, folder, [4, 12, 99]).collect()
    assert sorted(some, key=lambda r: r.start) == [r for r in rows if r.doc_id in (4, 12)]
    empty = new_work_dir(spark, "ids")
    id_store.write_ids(no_documents(spark), empty, tokenizer("word_bpe_49k.json"))
    assert id_store.read_ids(spark, empty).count() == 0


def shingles(text):
    w = WORD.findall((text or "").translate(LOWER))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    docs = near_copies(spark)
    rows = {r.doc_id: shingles(r.text) for r in docs.collect()}
    of = {i: i for i in rows}
    for i in rows:
        for j in range(i):
            common = len(rows[i] & rows[j])
            if common and 100 * common >= 75 * len(rows[i] | rows[j]):
                least, gone = sorted((of[i], of[j]))
                of = {k: least if v == gone else v for k, v in of.items()}
    want = {i: (len(s), of[i], of[i] == i) for i, s in rows.items()}
    got = {r[0]: tuple(r[1:]) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == want
    clusters, exact = near_dedup.candidate_clusters, near_dedup.confirmed_components
    monkeypatch.setattr(near_dedup, "candidate_clusters", lambda s: clusters(s, most=8))
    monkeypatch.setattr(near_dedup, "confirmed_components", lambda m, p: exact(m, p, pivots=4, block=7))
    got = {r[0]: tuple(r[1:]) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == want, "groups larger than a block"


def test_near_duplicates_of_odd_documents(spark):
    rows = near_dedup.near_duplicates(odd_documents(spark)).collect()
    kept = {r.doc_id: (r.component_id, r.kept) for r in rows if r.doc_id is not None}
    assert len(rows) == odd_documents(spark).count()
    assert kept[7] == (6, False) and kept[6] == (6, True) and kept[13] == (12, False)
    assert all(kept[i] == (i, True) for i in (0, 1, 2, 3, 4, 5))
    assert all(r.kept and r.component_id is None for r in rows if r.doc_id is None)
    assert near_dedup.near_duplicates(no_documents(spark)).count() == 0


def test_connected_components_equal_a_search(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 440)]
    of = {n: n for link in links for n in link}
    for a, b in links:
        least, gone = sorted((of[a], of[b]))
        of = {k: least if v == gone else v for k, v in of.items()}
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == of and len(got) == len(of)


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 16))
    vectors = [(c + rng.normal(size=16) * 0.12).tolist() for c in centres for _ in range(rng.integers(1, 25))]
    vectors += [vectors[0]] * 5 + [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, shard int")
    got = {r.vec_id: r for r in embedding_dedup.near_vectors(rows, shard_rows=60).collect()}
    n = len(vectors) - 8
    units = np.array(vectors[:n], np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    want = (units @ units.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(n)])
    assert len(got) == len(vectors) and (found <= want).all() and found.sum() >= 0.95 * want.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(n, n + 6))
    assert got[n + 7].component_id == n + 6 and got[n + 7].n_links == 1
    assert embedding_dedup.audit_recall(rows, embedding_dedup.near_vectors(rows, shard_rows=60)) >= 0.95
    assert embedding_dedup.near_vectors(rows.limit(0)).count() == 0


def test_near_vectors_widen_until_links_across_many_shards_are_found(spark):
    units = np.random.default_rng(9).normal(size=(1500, 4))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(units)], "vec_id long, embedding array<double>")
    found = embedding_dedup.near_vectors(rows, shard_rows=3).agg(F.sum("n_links")).first()[0]
    links = (units @ units.T >= 0.95).sum() - len(units)
    assert 0.9 * links <= found <= links


def test_quality_measurements_equal_plain_python(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choice(["ab", "cd", "e%", "F\n", "G"]) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(
        odd_documents(spark).selectExpr("doc_id + 1000 AS doc_id", "text"))
    rows = quality_rules.ledger(docs.where("doc_id is not null")).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in rows:
        w = WORD.findall(texts[r.doc_id])
        windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        repeated = {i + k for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in texts[r.doc_id].split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines, r.n_symbols) == (
            len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", texts[r.doc_id])))
        assert bool(r.failures & quality_rules.BASE.mask) == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))


def test_ablation_counts_what_each_rule_rejects(spark):
    rows = spark.createDataFrame([(0,), (1,), (3,), (2,), (2,), (4,)], "failures int")
    got = {r.rule: (r.failed, r.rejected_alone) for r in quality_rules.ablation(rows, quality_rules.BASE).collect()}
    assert got == {"few_words": (2, 1), "repeated_windows": (3, 2)}


def test_license_templates_accept_only_their_mandatory_words(spark):
    a = license_scan.compile_template("x", "granted to <who:3> [free of charge] under these terms")
    for text, end in [("granted to you under these terms", 6), ("granted to under these terms now", 5),
                      ("granted to a b c free of charge under these terms", 11), ("granted to a b c d under these terms", None),
                      ("granted to you free of under these terms", 8), ("granted to you under those terms", None)]:
        assert a.match(text.encode().split(), 0) == end, text
    docs = spark.createDataFrame([
        (1, "Released UNDER the MIT-License. Under the mit license!"), (2, "GNU General Public License, version 3."),
        (3, "cc by nc by nc"), (4, None), (5, "the mit licenses")], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels)
           for r in license_scan.license_labels(license_scan.scan_licenses(docs)).collect()}
    assert got == {1: (9, 2, 1, 5, "mit", "mit"), 2: (6, 0, None, None, "", "gpl-3"), 3: (5, 1, 0, 0, "cc-by-nc", "cc-by-nc"),
                   4: (0, 0, None, None, "", ""), 5: (3, 0, None, None, "", "")}
    assert license_scan.scan_licenses(odd_documents(spark)).count() == odd_documents(spark).count()


def test_slots_balance_and_move_little(spark):
    rows = sharding.with_slots(spark.range(5000).selectExpr("id AS doc_id", "id % 97 + 1 AS size"), ["doc_id"], slots=256)
    sizes = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    first = sharding.balanced_map(sizes, 4)
    placed = sharding.place(rows, first, ["doc_id"]).collect()
    shards = defaultdict(list)
    for r in placed:
        shards[r.shard].append(r.position)
    assert all(sorted(p) == list(range(len(p))) for p in shards.values()) and len(placed) == 5000
    loads = [r[1] for r in first.groupBy("shard").agg(F.sum("bytes")).collect()]
    assert max(loads) < 1.01 * min(loads)
    grown = sharding.balanced_map(sizes, 5, previous=first)
    moved = first.alias("a").join(grown.alias("b"), "virtual_slot").where("a.shard <> b.shard").agg(F.sum("a.bytes")).first()[0]
    loads = [r[1] for r in grown.groupBy("shard").agg(F.sum("bytes")).collect()]
    assert len(loads) == 5 and max(loads) < 1.05 * min(loads) and moved < 0.25 * sum(loads)


def test_perspectives_train_on_one_speaker_each(spark):
    # Turns made up for this test.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 3, "ann", None),
             (1, 3, "ann", None), (2, None, None, "who?"), (3, 600, "cy", "late"), (3, 0, "cy", "early")]
    got = chat_format.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    rows = {(r.conv_id, r.part, r.speaker): r for r in got}
    assert sorted(rows) == [(1, 0, "ann"), (1, 0, "bob"), (3, 0, "cy"), (3, 1, "cy")]
    ann = rows[1, 0, "ann"]
    assert ann.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n"
                        "<|im_start|>user name=bob\nHello<|im_end|>\n<|im_start|>assistant\n<|im_end|>")
    assert [ann.text[s.start:s.end] for s in ann.trained] == ["Hi < |im_end|><|im_end|>", "<|im_end|>"]


def test_classifier_ranks_held_out_documents(spark):
    folder = data_dir("sf0.1")
    scored = quality_classifier.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    rows = scored.where("held_out").join(read_table(spark, folder, "labels"), "doc_id").select("score", "quality").toPandas()
    rank, good = rows.score.rank(), rows.quality == 1
    area = (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.95


def test_classifier_scores_odd_documents(spark):
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(12)], "doc_id long, quality int, toxic int")
    docs = odd_documents(spark)
    for known in (labels, labels.limit(0)):
        rows = quality_classifier.score_quality(docs, known).collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert quality_classifier.score_quality(no_documents(spark), labels).count() == 0
