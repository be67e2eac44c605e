import random

import corpus_pipeline
from tests.conftest import data_dir
from tests.llm.texts import no_documents, odd_documents, words


def test_filtering_stages_return_whole_documents(spark):
    folder = data_dir("sf0.001")
    for docs, stages in ((odd_documents(spark), corpus_pipeline.STAGES[:-1]), (no_documents(spark), corpus_pipeline.STAGES[:2])):
        before = {tuple(r) for r in docs.collect()}
        for _, stage in stages:
            kept = stage(spark, docs, folder)
            assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} <= before


def test_pipeline_packs_the_documents_it_keeps(spark):
    folder = data_dir("sf0.001")
    rows = corpus_pipeline.run(spark, folder).select("doc_id").distinct().count()
    assert 0 < rows < spark.read.parquet(f"{folder}/documents.parquet").count()


def test_near_duplicates_with_null_or_repeated_ids_are_packed_once(spark):
    rng = random.Random(3)
    one, two, three = (" ".join(words(rng, 80)) for _ in range(3))
    docs = spark.createDataFrame([(5, one), (5, one), (None, one), (5, two), (None, three), (None, three), (9, two), (7, None)],
                                 "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(5, one), (5, two), (None, three), (7, None)], key=str)


def test_classifier_judges_each_row_by_its_own_text(spark, monkeypatch):
    def score(docs, labels, keep):
        return docs.selectExpr("doc_id", "if(text like 'bad%', 0, 1) as predicted", *keep)

    monkeypatch.setattr(corpus_pipeline.quality_classifier, "score_quality", score)
    docs = spark.createDataFrame([(1, "bad one"), (1, "good one"), (None, "bad two"), (None, "good two")], "doc_id long, text string")
    kept = corpus_pipeline.keep_by_classifier(spark, docs, data_dir("sf0.001")).collect()
    assert sorted(r.text for r in kept) == ["good one", "good two"]
