import numpy as np
import pyarrow as pa
import pytest

from bugscope.llm.quality import FEATURES, fit_additive_model, learn_quality, rate_quality, text_features


def test_features_of_odd_texts():
    rows = dict(zip(FEATURES, text_features(pa.array(["a A a a 12!\n", None, "", "é"])).T))
    assert np.allclose(rows["words"], np.log1p([5, 0, 0, 1]))
    assert np.allclose(rows["repeats"], [0.6, 0, 0, 0]) and np.allclose(rows["distinct_words"], [0.4, 0, 0, 1])
    assert np.allclose(rows["digits"], [2 / 12, 0, 0, 0]) and np.allclose(rows["other_bytes"], [0, 0, 0, 1])


def test_tables_learn_single_features_and_pairs():
    random = np.random.default_rng(4)
    x = random.random((6000, 4))
    band = (abs(x[:, 0] - 0.5) < 0.2).astype(float)
    either = ((x[:, 1] > 0.5) ^ (x[:, 2] > 0.5)).astype(float)
    for good in (band, either):
        model = fit_additive_model(x[:4000], good[:4000])
        assert ((model.score(x[4000:]) > 0.5) == good[4000:]).mean() > 0.95
    assert (1, 2) in fit_additive_model(x, either).pairs


@pytest.mark.parametrize("good, expected", [([], 0.5), ([1, 1], 0.75), ([0, 0], 0.25)])
def test_labels_of_one_kind_give_one_score(good, expected):
    model = fit_additive_model(np.random.default_rng(0).random((len(good), 3)), np.array(good, dtype=float))
    assert np.allclose(model.score(np.ones((2, 3))), expected)


def test_held_out_texts_are_rated_right(spark):
    words = "some plain words that make up a normal sentence of a text".split()
    random = np.random.default_rng(6)
    rows = []
    for i in range(400):
        picked = random.choice(words, 30)
        rows.append((i, " ".join(picked) + "." if i % 2 else " ".join([picked[0].upper() + "!!"] * 30), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (7, None), (9999, 0)], "doc_id long, quality int")
    model = learn_quality(docs.where("doc_id < 300"), labels)
    got = rate_quality(docs, model).where("doc_id >= 300").collect()
    assert len(got) == 100 and all(r.predicted == r.doc_id % 2 and 0 <= r.score <= 1 for r in got)
    odd = spark.createDataFrame([(1, None), (1, None), (2, "")], "doc_id long, text string")
    assert rate_quality(odd, model).count() == 3 and rate_quality(odd.where("false"), model).count() == 0
    assert learn_quality(docs, labels.where("false")).score(np.zeros((1, len(FEATURES)))) == 0.5
