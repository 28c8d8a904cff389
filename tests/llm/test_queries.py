"""The queries over whole tables, value by value against plain Python, on a small folder with odd rows.

All texts, addresses and vectors are made up for these tests.
"""

import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from bugscope.llm import class_model, languages, licenses, minhash, mixing, near_vectors, quality, search, sharding, urls
from bugscope.session import fresh_dir

SPACES = r"[^\x20\x09-\x0D]+"
ENGLISH = "the weather was fine and we walked along the river with our friends until it was dark".split()
GERMAN = "das wetter war schön und wir gingen mit unseren freunden am fluss entlang bis es dunkel wurde".split()


def made_up_documents():
    rng = random.Random(4)
    rows = []
    for i in range(120):
        lang, words = ("en", ENGLISH) if i % 2 else ("de", GERMAN)
        text = " ".join(rng.choices(words, k=rng.randint(8, 30)))
        rows.append((i, text, lang, ["web", "books", "news", None][i * i % 4 if i % 5 else 2]))
    long = rows[3][1].split() * 2
    rows += [
        (200, None, "en", "web"), (201, "", None, None), (202, " \t\n", "en", "news"), (203, "12 34!", "de", "books"), (204, "word", "en", "web"),
        (205, rows[7][1], "en", "books"), (206, rows[7][1].upper(), "en", "web"), (207, " ".join(long), "en", "web"), (208, " ".join([*long, "dark"]), "en", "web"),
        (209, "MIT license, the mit\nlicense or the Apache-License; General public license", "en", "web"), (210, "submit license. mit licenses", "en", "web"),
    ]
    return rows


DOCUMENTS = made_up_documents()
PAGES = [
    None, "", "no-scheme.example.com/en/", "https://example.com/en/a?b#c", "http://WWW.Example.com/en/", "http://www.example.com/EN/", "https://badexample.com/en/x",
    "https://shop.net/es/1", "https://shop.net/fr/", "https://shop.net/es", "https://net/es/", "ftp://a.b.example.com/en/#x", "https://example.com?x=/en/", "https://example.com",
]


def made_up_vectors():
    rng = np.random.default_rng(5)
    base = rng.normal(size=(150, 16))
    near = base[:40] + rng.normal(size=(40, 16)) * 0.3 * np.linspace(0.2, 1.5, 40)[:, None]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.concatenate([base, near, 2 * base[:5]]).astype(np.float32))]
    return rows + [(300, None), (350, [0.0] * 16), (400, [math.nan] + [1.0] * 15), (450, [None] + [1.0] * 15), (500, [math.inf] + [1.0] * 15)]


VECTORS = made_up_vectors()


@pytest.fixture(scope="module")
def folder(spark):
    path = fresh_dir(spark, "test-queries")
    docs = [(*r, len(r[1] or "")) for r in DOCUMENTS]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], int(r[2] == "en"), 0) for r in DOCUMENTS[:120]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(i, u, "") for i, u in enumerate(PAGES)], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    spark.createDataFrame([(*v, 0) for v in VECTORS], "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_mix_meets_the_targets_of_its_sources(spark, folder):
    got = by_id(mixing.document_mix(spark, folder))
    size = {i: len(re.findall(SPACES, text or "")) for i, text, _, _ in DOCUMENTS}
    members = defaultdict(list)
    for i, _, _, source in DOCUMENTS:
        members[source].append(i)
    names = sorted(members, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + n % 3 for n, s in enumerate(names)}
    words = {s: sum(size[i] for i in members[s]) for s in names}
    target, open_ones = {}, set(names)
    while True:
        left = sum(words.values()) - sum(target.values())
        shares = {s: left * weight[s] / sum(weight[o] for o in open_ones) for s in open_ones}
        full = {s for s in open_ones if shares[s] > 3 * words[s]}
        if not full:
            break
        target |= {s: 3 * words[s] for s in full}
        open_ones -= full
    target |= shares
    assert got.keys() == size.keys()
    for s in names:
        assert all((got[i].size, got[i].source_size) == (size[i], words[s]) and got[i].target == pytest.approx(target[s]) for i in members[s])
        assert all(got[i].taken <= 3 * size[i] for i in members[s])
        assert abs(sum(got[i].taken for i in members[s]) - target[s]) <= max(size[i] for i in members[s])


def test_vector_links_and_components(spark, folder):
    sound = {i: np.array(v, dtype=np.float64) for i, v in VECTORS if v and None not in v and np.isfinite(v).all() and any(v)}
    links = [(a, b) for a in sound for b in sound if a < b and sound[a] @ sound[b] / np.linalg.norm(sound[a]) / np.linalg.norm(sound[b]) >= 0.95]
    count, label = Counter(i for link in links for i in link), smallest_reachable([i for i, _ in VECTORS], links)
    got = by_id(near_vectors.vector_duplicates(spark, folder), "vec_id")
    assert len(links) > 10
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in got.items()} == {i: (count[i], label[i], label[i] == i) for i, _ in VECTORS}


def test_nearest_vectors(spark, folder):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in VECTORS if v and None not in v and np.isfinite(v).all()}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-sum(x * y for x, y in zip(whole[q], whole[i])), i) for i in whole if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    got = search.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_page_rules(spark, folder):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
    got = by_id(urls.page_verdicts(spark, folder), "page_id")
    for i, url in enumerate(PAGES):
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if url and "://" in url else ("", "")
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and (path.startswith(p))]
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, max(fits)[1] if fits else None), url
        assert got[i].verdict in ({max(fits)[2]} if fits else {"allow", "block"})


def test_document_groups(spark, folder):
    sets = {}
    for i, text, _, _ in DOCUMENTS:
        words = re.findall(SPACES, (text or "").lower())
        sets[i] = {tuple(words[j:j + 2]) for j in range(max(len(words) - 1, 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label = smallest_reachable(sets, links)
    got = by_id(minhash.document_duplicates(spark, folder))
    assert len(links) >= 4
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_single_word_scores(spark, folder):
    tokens = {i: [*re.findall(SPACES, (text or "").lower()), None] for i, text, _, _ in DOCUMENTS}
    held_out = {i for i in tokens if crc32(str(i).encode()) % 7 == 2}
    count = Counter(t for i, ts in tokens.items() if i not in held_out for t in ts)
    total = sum(count.values())
    got = by_id(class_model.document_scores(spark, folder))
    assert got.keys() == tokens.keys()
    for i, ts in tokens.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held_out, len(ts), sum(t in count for t in ts), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[t] + 1) / (total + len(count) + 1)) for t in ts))
        assert r.score < 0


def test_license_phrases(spark, folder):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    got = by_id(licenses.document_licenses(spark, folder))
    for i, text, _, _ in DOCUMENTS:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(j, label) for phrase, label in phrases.items() for j in range(len(words)) if words[j:j + len(phrase.split())] == phrase.split()]
        starts = [j for j, _ in places]
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_learned_languages_and_quality(spark, folder):
    langs, rated = by_id(languages.document_languages(spark, folder)), by_id(quality.document_quality(spark, folder))
    for i, text, lang, _ in DOCUMENTS:
        assert langs[i].held_out == (crc32(str(i).encode()) % 5 == 0) and rated[i].held_out == (crc32(str(i).encode()) % 4 == 2)
        assert 0 <= langs[i].score <= 1 and 0 <= rated[i].score <= 1 and rated[i].predicted == (rated[i].score >= 0.7)
        if not re.search(r"[^\W\d_]", text or ""):
            assert langs[i].lang_pred == "und"
        elif i < 120:
            assert langs[i].lang_pred == lang


def test_shards(spark, folder):
    got = by_id(sharding.document_shards(spark, folder))
    shards = defaultdict(list)
    for i, text, _, _ in DOCUMENTS:
        raw = (text or "").encode()
        assert (got[i].size, got[i].text_crc32, got[i].law) == (len(raw) + 1, crc32(raw), "bytes")
        shards[got[i].shard].append(got[i])
    assert sorted(shards) == list(range(8))
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in shards.values())
    assert got[7].shard == got[205].shard
    assert max(sum(r.size for r in rows) for rows in shards.values()) <= sum(r.size for r in got.values()) / 8 + 2 * max(r.size for r in got.values())
