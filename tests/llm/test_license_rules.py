import re

from bugscope.llm.licenses import LICENSES, Signature, scan_licenses


def examples(pattern: str) -> set[str]:
    """Texts that a licence's pattern matches: every choice of its groups, the shortest of the rest."""
    pattern = re.sub(r"\(\?<?![^()]*\)", "", pattern)
    group = re.search(r"\(\?:([^()]*)\)(\??)", pattern)
    if group:
        choices = group[1].split("|") + [""] * bool(group[2])
        return {text for choice in choices for text in examples(pattern[: group.start()] + choice + pattern[group.end() :])}
    plain = re.sub(r"\[[^]]*(.)\]\+?", r"\1", pattern).replace(r"\w+", "x")
    return {re.sub(r".\?", "", plain)}


def test_every_name_is_found_when_it_is_the_whole_text(spark):
    texts = sorted({text for _, _, pattern in LICENSES for text in examples(pattern)})
    assert len(texts) > len(LICENSES)
    found = scan_licenses(spark.createDataFrame([(text,) for text in texts], "text string"))
    assert [r.text for r in found.where("size(detections) = 0").collect()] == []


def test_short_notices_without_the_word_licence(spark):
    # Notices made up for the test.
    notices = {
        "Released as CC BY-SA 4.0": "cc-by-sa",
        "Apache 2.0": "apache-2.0",
        "BSD 3-Clause": "bsd-3-clause",
        "CeCILL-B": "cecill",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    }
    found = scan_licenses(spark.createDataFrame([(text,) for text in notices], "text string")).collect()
    assert {r.text: [d.label for d in r.detections] for r in found} == {text: [label] for text, label in notices.items()}


def test_texts_without_words(spark):
    found = scan_licenses(spark.createDataFrame([(None,), ("",), (" .",)], "text string")).collect()
    assert [(r.n_words, r.places, r.detections) for r in found] == [(0, [], [])] * 3


def test_ordinary_sentences_have_no_licence(spark):
    # Sentences made up for the test.
    texts = ["It runs FreeBSD on old hardware.", "Apache 2.4 with PHP", "Send the cc by mail to Pat.", "An elastic license plate", "A new BSD release", "Licensed under CC BY", "FreeBSD license"]
    found = scan_licenses(spark.createDataFrame([(text,) for text in texts], "text string")).collect()
    assert {r.text: [d.label for d in r.detections] for r in found if r.detections} == {"Licensed under CC BY": ["cc-by"], "FreeBSD license": ["bsd-2-clause"]}


def test_only_matches_inside_others_are_suppressed(spark):
    # Notices made up for the test.
    notices = {
        "Apache License, 2-clause BSD license": ["apache-2.0", "bsd-2-clause"],
        "GNU Lesser General Public License, version 3 or later": ["lgpl-3.0"],
        "Affero General Public License v2 or later": ["agpl"],
        "It is under CC BY-NC 4.0": ["cc-by-nc"],
        "Released under the MIT license. MIT license again, and the zlib/libpng license": ["mit", "mit", "zlib"],
    }
    found = scan_licenses(spark.createDataFrame([(text,) for text in notices], "text string")).collect()
    assert {r.text: [d.label for d in r.detections] for r in found} == notices


def test_matches_are_counted_once_each(spark):
    rules = [Signature("long", "b", " a b c(?= )", 0.9), Signature("across", "c", " c d(?= )", 0.8), Signature("inside", "b", " b(?= )", 0.7), Signature("both", "d", " b c d(?= )", 0.6)]
    found = scan_licenses(spark.createDataFrame([("A b c d. b, a b c; x b b",)], "text string"), rules).first()
    assert [(d.label, d.phrase, d.times) for d in found.detections] == [("long", "a b c", 2), ("across", "c d", 1), ("inside", "b", 3)]
