import random

import pyarrow as pa

from bugscope.llm import minhash, words
from bugscope.llm.words import hashed_words


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width):
    sets = {i: shingles(t, width) for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        before = dict(group)
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
        if group == before:
            break
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_words_end_with_blanks_and_texts():
    texts = ["one Two", None, "", "two\tTHREE\x0bone ", " ", "onetwo", "É é x"]
    found = hashed_words(pa.array(texts))
    assert found.counts.tolist() == [2, 0, 0, 3, 0, 1, 2]
    one, two, two_again, three, one_again, joined = found.hashes[:6]
    assert one == one_again and two == two_again and len({one, two, three, joined}) == 4
    sliced = hashed_words(pa.array(texts).slice(3, 3))
    assert sliced.hashes.tolist() == found.hashes[2:6].tolist()


def test_long_texts_are_hashed_in_parts(monkeypatch):
    texts = pa.array(["", "ab " * 50 + "x" * 30, None, "y" * 25, "z", " a  b ", "", "word"])
    whole = hashed_words(texts)
    for size in (1, 7, 16, 40):
        monkeypatch.setattr(words, "PART_BYTES", size)
        for one, other in zip(whole, hashed_words(texts)):
            assert one.tolist() == other.tolist()


def test_groups_as_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash, "TILE_ROWS", 15)
    chance = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for group in range(8):
        text = chance.choices(vocabulary, k=60)
        for _ in range(40 if group == 0 else 6):
            edited = [w if chance.random() > 0.06 else chance.choice(vocabulary) for w in text]
            rows.append((len(rows) * 7 % 1009, " ".join(edited)))
    rows += [(2000, rows[0][1].upper()), (2001, "a"), (2002, "A "), (2003, None), (2004, " \n"), (2005, "a b")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, bucket int")
    for width in (2, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicate_groups(frame, width).collect()}
        assert got == brute_force(rows, width)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(30))
    frame = spark.createDataFrame([(4, text), (4, text), (6, text), (None, text), (None, None)], "doc_id long, text string")
    got = sorted(map(str, (tuple(r) for r in minhash.near_duplicate_groups(frame).collect())))
    assert got == sorted(["(4, 26, 4, True)", "(4, 26, 4, True)", "(6, 26, 4, False)", "(None, 26, None, True)", "(None, 0, None, True)"])
    assert minhash.near_duplicate_groups(frame.where("false")).count() == 0
