import re

from bugscope.llm.licenses import PHRASES, scan_licenses, signatures

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Notices made up for the test.
TEXTS = {
    1: "Released under the MIT License.\nMIT-license, mit license!",
    2: "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    3: "SPDX-License-Identifier: GPL-2.0 and also the Apache License, Version 2.0",
    4: "the licensee spoke of a submit license and an admit",
    5: "GENERAL PUBLIC\n\nLICENSE general public license",
    6: "Licensed under CC BY-NC 4.0.",
    7: "no such words é ü 123",
    8: None,
    9: "",
    10: "mit mit license license " * 3000,
}


def places(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split())


def test_places_and_detections(spark):
    docs = spark.createDataFrame([(i, t, 3) for i, t in TEXTS.items()], "doc_id long, text string, places int")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, text in TEXTS.items():
        assert (got[i].n_words, sorted(map(tuple, got[i].places))) == places(text)
    labels = {i: [d.label for d in r.detections] for i, r in got.items()}
    assert labels == {1: ["mit", "mit"], 2: ["lgpl-2.1"], 3: ["gpl-2.0", "apache-2.0"], 4: [], 5: [], 6: ["cc-by-nc"], 7: [], 8: [], 9: [], 10: ["mit"]}
    assert got[1].detections[0].phrase == "released under the mit license" and got[1].detections[1].times == 2
    assert got[10].detections[0].times == 3000
    assert scan_licenses(docs.where("false")).count() == 0


def test_rules_are_ordered_by_confidence():
    rules = signatures()
    assert len(rules) > 200
    assert [r.confidence for r in rules] == sorted((r.confidence for r in rules), reverse=True)
    assert all(re.compile(r.pattern) for r in rules)
