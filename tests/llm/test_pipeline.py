import os

from pyspark.sql import functions as F

import corpus_pipeline
from bugscope.llm.minhash import near_duplicate_groups
from bugscope.session import fresh_dir


def test_stages_hand_on_documents_and_the_last_gives_tokens(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.union(spark.createDataFrame([(None, None, None, None, None), (10**9, "", "en", None, 0), (None, "Ein kurzer Text ohne Nummer.", "de", None, 28)], docs.schema))
    sizes = []
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder).cache()
        sizes.append(docs.count())
        if name != "tokens":
            assert docs.schema.names == before.schema.names
        if name == "near_duplicates":
            assert docs.count() == before.join(docs, "doc_id", "left_semi").count() + docs.where("doc_id is null").count()
            assert near_duplicate_groups(docs).where("not kept").count() == 0
    assert 0 < sizes[2] < sizes[1] < sizes[0] < 203
    assert docs.where(~F.col("exact") | (F.size("token_ids") != F.col("n_tokens"))).count() == 0


def made_up_tables(spark, langs, labels):
    """A folder of labels and made-up documents, with an extra column, repeated ids and a very long text."""
    folder = fresh_dir(spark, "test-pipeline")
    texts = ["A short text about birds.", "Ein Text auf Deutsch.", "word " * 60_000, "Same id, other text.", "Same id, first text.", "12 34", None]
    ids = [1, 2, 3, 4, 4, 5, 6]
    rows = [(i, t, lang, "s", len(t or ""), "extra") for i, t, lang in zip(ids, texts, langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return docs, folder


def test_without_labels_nothing_is_dropped_for_want_of_a_model(spark):
    docs, folder = made_up_tables(spark, [None] * 7, [(1, None), (2, 1)])
    kept = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert kept.columns == corpus_pipeline.COLUMNS and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 4]
    assert sorted(r.doc_id for r in corpus_pipeline.keep_good_texts(spark, kept, folder).collect()) == [1, 2, 3, 4, 4]


def test_of_repeated_ids_the_first_text_stays(spark):
    docs, folder = made_up_tables(spark, ["en", "de", "en", "en", "en", None, None], [])
    for rows in (docs, docs.orderBy(F.desc("text"))):
        kept = corpus_pipeline.keep_one_of_each_group(spark, rows, folder)
        assert [r.text for r in kept.where("doc_id = 4").collect()] == ["Same id, first text."]
        assert kept.count() == 6


def test_empty_tables_pass_through_all_stages(spark):
    docs, folder = made_up_tables(spark, [None] * 7, [])
    rows = docs.where("false")
    for _, stage in corpus_pipeline.STAGES:
        rows = stage(spark, rows, folder)
        assert rows.count() == 0
