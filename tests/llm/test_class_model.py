from collections import Counter

import numpy as np
import pytest

from bugscope.llm import class_model
from bugscope.llm.class_model import class_likelihood, class_neighbours, class_pairs, count_tokens, exchange, exchange_classes, learn_classes, score_texts


def test_misplaced_words_move_to_words_of_like_neighbours(spark, monkeypatch):
    monkeypatch.setattr(class_model, "CLASSES", 3)
    random = np.random.default_rng(0)
    # Words 0-19, 20-39 and 40-59 follow one another in turn.
    pairs = Counter(((g % 3) * 20 + int(a), (g + 1) % 3 * 20 + int(b)) for g, (a, b) in enumerate(random.integers(0, 20, (20000, 2))))
    frame = spark.createDataFrame([(*p, n) for p, n in pairs.items()], "a int, b int, n long")
    right = np.repeat([0, 1, 2], 20)
    start = np.where(np.arange(60) % 5 == 0, (right + 1) % 3, right)
    neighbours = class_neighbours(frame, start)
    assert neighbours.sum() == 2 * 20000
    assert exchange(neighbours, start).tolist() == right.tolist()
    classes, found = exchange_classes(frame, 60)
    assert class_likelihood(found) >= class_likelihood(class_pairs(class_neighbours(frame, np.arange(60) % 3)[0], np.arange(60) % 3))
    assert np.allclose(found, class_pairs(class_neighbours(frame, classes)[0], classes))


def test_scores_of_seen_and_unseen_texts(spark):
    random = np.random.default_rng(1)
    nouns, verbs = [f"noun{i}" for i in range(30)], [f"does{i}" for i in range(30)]
    text = lambda: " ".join(w for _ in range(20) for w in (random.choice(nouns), random.choice(verbs)))
    rows = [(i, False, text()) for i in range(200)] + [(i, True, text()) for i in range(200, 240)]
    rows += [(300, True, None), (301, True, ""), (302, True, "noun1 Neverseen noun1"), (303, True, "noun1 " * 20000), (None, True, "noun1"), (303, True, "x")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, held_out boolean, text string, score int")
    training = docs.where("not held_out")
    vocabulary = count_tokens(training)
    model, words = learn_classes(training, vocabulary)
    got = score_texts(docs, words, model).collect()
    assert len(got) == len(rows)

    split = lambda t: (t or "").lower().split() + [""]
    counts = Counter(w for _, held_out, t in rows if not held_out for w in split(t))
    total = sum(counts.values())
    expected = sorted(
        (len(split(t)), sum(counts[w] > 0 for w in split(t)), sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in split(t))) for _, _, t in rows
    )
    assert np.allclose(sorted((r.n_tokens, r.n_known, r.base_score) for r in got), expected)
    assert all(r.train_tokens == total and r.score < 0 for r in got)
    held_out = [r for r in got if r.doc_id and 200 <= r.doc_id < 240]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 5 * len(held_out)

    # All followers of a class and all words of a class, the unknown one included, add up to one.
    assert np.allclose((10**model.follow).sum(axis=1), 1)
    found = {r.word.decode(): (r.n, r["class"]) for r in words.collect()}
    assert {w: n for w, (n, _) in found.items()} == counts
    inside = np.bincount([k for _, k in found.values()], weights=[n + 1 for n, _ in found.values()], minlength=class_model.CLASSES) + 1
    assert np.allclose(inside, 10**model.class_total)
    assert np.allclose(10**model.unknown, (10**model.follow / inside).sum(axis=1))


def test_rare_words_move_by_the_classes_before_them(spark, monkeypatch):
    monkeypatch.setattr(class_model, "CLASSES", 8)
    monkeypatch.setattr(class_model, "ONE_IN", 50)
    monkeypatch.setattr(class_model, "COUNTED_PAIRS", 500)
    random = np.random.default_rng(2)
    # After "the" comes one of 300 rare names, after "to" one of 300 rare verbs; their endings tell nothing.
    rare = random.permutation(600)
    text = lambda: " ".join(f"see the w{rare[random.integers(300)]}x try to w{rare[300 + random.integers(300)]}x" for _ in range(30))
    texts = spark.createDataFrame([(text(),) for _ in range(80)], "text string").repartition(3)
    model, words = learn_classes(texts, count_tokens(texts))
    kinds = {r.word.decode(): r["class"] for r in words.collect()}
    names, verbs = ({kinds[f"w{i}x"] for i in part if f"w{i}x" in kinds} for part in (rare[:300], rare[300:]))
    assert not names & verbs
    assert set(model.units.words) <= {b"", b"see", b"the", b"try", b"to"}


@pytest.mark.parametrize("texts", [[], [None], ["only one"]])
def test_little_to_learn_from(spark, texts):
    docs = spark.createDataFrame([(1, True, "a b")] + [(2, False, t) for t in texts], "doc_id long, held_out boolean, text string")
    training = docs.where("not held_out")
    vocabulary = count_tokens(training)
    model, words = learn_classes(training, vocabulary)
    got = score_texts(docs, words, model).where("doc_id = 1").first()
    assert got.n_tokens == 3 and np.isfinite(got.score) and np.isfinite(got.base_score)
    assert score_texts(docs.where("false"), words, model).count() == 0
