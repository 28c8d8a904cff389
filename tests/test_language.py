"""Language identification: held-out accuracy and invariances."""

import pytest
from pyspark.sql import functions as F

from bugscope.operators import language
from bugscope.plans import language as plans

from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_held_out_accuracy(spark, scale):
    acc = plans.language_accuracy(spark, f"{data_root()}/{scale}").collect()
    assert {r["lang"] for r in acc} == {"en", "it", "de", "fr", "es"}
    assert all(r["accuracy"] >= 0.95 for r in acc), acc


def test_case_and_letters(spark):
    model = plans.trained_model(spark, f"{data_root()}/sf0.01")
    # Made-up texts: the same sentence in two cases, digits only, and punctuation only.
    texts = spark.createDataFrame(
        [(1, "Il programma si chiude quando salvo"), (2, "IL PROGRAMMA SI CHIUDE QUANDO SALVO"), (3, "12345"), (4, "()"), (5, None),
         (6, "\u0301\u0301 42")],
        "sample_id long, text string",
    )
    got = {r["sample_id"]: r["lang"] for r in language.detect(model, texts, ["sample_id"]).collect()}
    assert got[1] == got[2] == "it"
    assert got[3] is None and got[4] is None and got[5] is None and got[6] is None


def test_scores_are_the_same_with_and_without_a_row_per_gram(spark, monkeypatch):
    model = plans.trained_model(spark, f"{data_root()}/sf0.01")
    # Made-up texts, some of them with letters that the samples lack.
    texts = ["a", "È già", "die Größe", "x y", "\u4e00\u4e8c 42", "Ошибка menu", "", None, "?!", "menu " * 900, "\u0301a"]
    texts = spark.createDataFrame(list(enumerate(texts * 3)), "id long, text string").union(
        spark.read.parquet(f"{data_root()}/odd/bug_rows.parquet").selectExpr("monotonically_increasing_id() + 100", "summary").limit(3000)
    ).persist()
    found = language.score(model, texts, ["id"])
    monkeypatch.setattr(language, "CHARACTERS", 50)
    in_pieces = language.score(model, texts, ["id"])
    monkeypatch.setattr(language, "MOST_GRAMS", 0)
    joined = language.score(model, texts, ["id"])
    assert sorted(found.collect()) == sorted(in_pieces.collect()) == sorted(joined.collect())
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Join" not in plan


def test_training_counts_grams_without_a_row_per_gram(spark, monkeypatch):
    # Made-up texts, some without letters.
    texts = ["Il menu è chiuso", "menu menu", "a", "42 ?!", None, "  x--y  ", "一二 ok"]
    rows = spark.createDataFrame([("it" if i % 2 else "en", t) for i, t in enumerate(texts * 3)], "lang string, text string")
    one_by_one = rows.select("lang", F.explode(language.text_grams(F.col("text"))).alias("gram")).groupBy("lang", "gram").count()
    monkeypatch.setattr(language, "CHARACTERS", 10)
    counted = language.gram_counts(rows)
    assert sorted(counted.collect()) == sorted(one_by_one.collect())
    assert "Generate" not in counted._jdf.queryExecution().optimizedPlan().toString()
