import numpy as np

from bugscope.llm.languages import identify_languages, language_shares, learn_languages

# Sentences made up for the test.
SENTENCES = {
    "en": "the weather was fine and they walked through the old town while children were playing with the dog",
    "de": "das wetter war schön und sie gingen durch die alte stadt während kinder mit dem hund spielten",
    "fr": "il faisait beau et ils se promenaient dans la vieille ville pendant que les enfants jouaient avec le chien",
}


def test_main_language_and_its_share(spark):
    samples = [(1, text, lang) for lang, text in SENTENCES.items()] + [(2, None, "en"), (3, "text", None)]
    names, table = learn_languages(spark.createDataFrame(samples, "doc_id long, text string, lang string"))
    assert names == ["de", "en", "fr"]
    texts = {
        1: "The children played in the town", 2: "Die Kinder spielten in der Stadt.", 3: "12 + 7 !", 4: None, 5: "", 6: "́ \U0001f600",
        7: " ".join([SENTENCES["en"]] * 3 + [SENTENCES["fr"]]), 8: "les enfants " * 5000, 9: "les enfants",
    }
    docs = spark.createDataFrame([(i, t, "old", 5) for i, t in texts.items()], "doc_id long, text string, lang_pred string, extra int")
    got = {r.doc_id: r for r in identify_languages(docs, names, table).collect()}
    assert {i: r.lang_pred for i, r in got.items()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "und", 7: "en", 8: "fr", 9: "fr"}
    assert all(0 <= r.score <= 1 for r in got.values()) and got[3].score == got[6].score == 0
    assert 0.6 < got[7].score < 0.85 and got[8].score > 0.99 > got[9].score
    assert got[1].extra == 5
    assert identify_languages(docs.where("false"), names, table).count() == 0


def test_nothing_learned_gives_no_language(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    names, table = learn_languages(docs)
    assert names == [] and [(r.lang_pred, r.score) for r in identify_languages(docs, names, table).collect()] == [("und", 0.0)]


def test_shares_follow_the_words():
    likelihood = np.array([[1, 1, 1, 1e-6, 1, 1e-6], [1e-6, 1e-6, 1e-6, 1, 1, 1]], dtype=np.float32)
    text = np.array([0, 0, 0, 0, 1, 1])
    shares, _ = language_shares(likelihood, text, np.ones((2, 2)))
    assert np.allclose(shares[:, 0], [0.75, 0.25], atol=1e-3) and shares[1, 1] > 0.9
    only, _ = language_shares(likelihood, text, np.array([[1, 1], [0, 0]]))
    assert np.allclose(only, [[1, 1], [0, 0]])
