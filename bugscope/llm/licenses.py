"""Licence scan: ordered signature rules behind a keyword test.

Texts are reduced to lower-case words joined by single spaces. The rules whose keyword
occurs are applied in order, the most specific first. The words that a rule has matched
are marked, and a match of marked words only is suppressed: it lies inside what was
found before (``mit license`` inside ``released under the mit license``). A match that
reaches beyond them counts. All of it is built from SQL functions.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What separates words once A-Z are in lower case: ASCII other than digits and letters.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
#: Stands before a word that a rule has matched, in place of the space.
MARK = "\t"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases whose places are reported, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, keyword (part of all that the pattern matches) and pattern of each licence, more specific names before those that they contain.
#: Names that are ordinary words too need a complete version or a licence word beside them.
LICENSES = (
    ("agpl-3.0-or-later", "affero", r"(?:gnu )?affero general public license(?: agpl)?(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?3(?: 0)? or (?:any later|at your option|later|newer)"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license(?: agpl)?(?: version| v)? ?3(?: 0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public license"),
    ("agpl", "agpl", r"(?:gnu )?agpl(?: ?v?3)?"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public license(?: lgpl)?(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public license(?: lgpl)?(?: version| v)? ?2 1"),
    ("lgpl-2.0", "library", r"(?:gnu )?library general public license(?: version| v)? ?2(?: 0)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?: ?v?[23](?: [01])?)?"),
    ("gpl-3.0-or-later", "general public", r"(?:gnu )?(?<!affero )(?<!lesser )(?<!library )general public license(?: gpl)?(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?3(?: 0)? or (?:any later|at your option|later|newer)"),
    ("gpl-2.0-or-later", "general public", r"(?:gnu )?(?<!affero )(?<!lesser )(?<!library )general public license(?: gpl)?(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?2(?: 0)? or (?:any later|at your option|later|newer)"),
    ("gpl-3.0", "general public", r"(?:gnu )?(?<!affero )(?<!lesser )(?<!library )general public license(?: gpl)?(?: version| v)? ?3(?: 0)?"),
    ("gpl-2.0", "general public", r"(?:gnu )?(?<!affero )(?<!lesser )(?<!library )general public license(?: gpl)?(?: version| v)? ?2(?: 0)?"),
    ("gpl-1.0", "general public", r"(?:gnu )?(?<!affero )(?<!lesser )(?<!library )general public license(?: gpl)?(?: version| v)? ?1(?: 0)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl(?: version| v)? ?3(?: 0)?"),
    ("gpl-3.0", "gplv3", r"(?:gnu )?gplv3"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl(?: version| v)? ?2(?: 0)?"),
    ("gpl-2.0", "gplv2", r"(?:gnu )?gplv2"),
    ("eupl", "european union", r"european union public licen[cs]e(?: version| v)?(?: 1 [012])?"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation license(?: version| v)?(?: 1 [123])?"),
    ("apache-2.0", "apache", r"apache(?: software)? license(?: version| v)? ?2(?: 0)?"),
    ("apache-1.1", "apache", r"apache(?: software)? license(?: version| v)? ?1 1"),
    ("apache-1.0", "apache", r"apache(?: software)? license(?: version| v)? ?1(?: 0)?"),
    ("apache-2.0", "apache", r"apache (?:2 0(?: license)?|2 license)"),
    ("mit-0", "mit", r"mit no attribution(?: license)?"),
    ("mit", "mit", r"mit licen[cs]e"),
    ("mit", "permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd-4-clause", "bsd", r"(?:(?:bsd 4 clause|4 clause bsd|four clause bsd)(?: license)?|original bsd license)"),
    ("bsd-3-clause", "bsd", r"(?:(?:bsd 3 clause|3 clause bsd|three clause bsd)(?: license)?|(?:new|modified|revised) bsd license)"),
    ("bsd-2-clause", "bsd", r"(?:(?:bsd 2 clause|2 clause bsd|two clause bsd)(?: license)?|(?:simplified |free)bsd license)"),
    ("0bsd", "bsd", r"(?:0bsd|zero clause bsd|bsd zero clause)(?: license)?"),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]e"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2.0", "mozilla", r"mozilla public license(?: mpl)?(?: version| v)? ?2(?: 0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: mpl)?(?: version| v)? ?1 1"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("epl-2.0", "eclipse", r"eclipse public license(?: version| v)? ?2(?: 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public license(?: version| v)? ?1(?: 0)?"),
    ("epl", "eclipse", r"eclipse public license"),
    ("cpl-1.0", "common public", r"common public license(?: version| v)?(?: 1 0)?"),
    ("cddl", "common development", r"common development and distribution license(?: cddl)?(?: version| v)?(?: 1 [01])?"),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd(?: [1234] 0)?"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa(?: [1234] 0)?"),
    ("cc-by-nc", "cc by", r"cc by nc(?: [1234] 0)?"),
    ("cc-by-nd", "cc by", r"cc by nd(?: [1234] 0)?"),
    ("cc-by-sa", "cc by", r"cc by sa(?: [1234] 0)?"),
    ("cc-by", "cc by", r"(?:cc by (?:[1234] 0|license)|under (?:the |a )?cc by(?! nc| nd| sa))"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: [1234] 0)?"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike(?: [1234] 0)?"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial(?: [1234] 0)?"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1234] 0)?"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike(?: [1234] 0)?"),
    ("cc-by", "creative commons", r"creative commons attribution(?: [1234] 0)?"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", "creative commons", r"creative commons (?:zero|public domain dedication)"),
    ("cc", "creative commons", r"creative commons(?: license)?"),
    ("odbl-1.0", "open database", r"open database license(?: odbl)?(?: version| v)?(?: 1 0)?"),
    ("ofl-1.1", "open font", r"(?:sil )?open font license(?: version| v)?(?: 1 [01])?"),
    ("isc", "isc", r"isc license"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("libpng", "libpng", r"libpng license"),
    ("libpng", "png reference", r"png reference library license"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "what the", r"do what the \w+ you want to public license"),
    ("bsl-1.0", "boost", r"boost software license(?: version| v)?(?: 1 0)?"),
    ("busl-1.1", "business source", r"business source license(?: version| v)?(?: 1 1)?"),
    ("sspl-1.0", "server side", r"server side public license(?: version| v)?(?: 1)?"),
    ("elastic-2.0", "elastic", r"(?:elastic license(?: version| v)? ?2(?: 0)?|under the elastic license)"),
    ("commons-clause", "commons clause", r"commons clause(?: license)?"),
    ("polyform", "polyform", r"polyform (?:noncommercial|small business|shield|strict|perimeter) license"),
    ("artistic-2.0", "artistic", r"artistic license(?: version| v)? ?2(?: 0)?"),
    ("artistic", "artistic", r"artistic license"),
    ("psf-2.0", "python", r"python(?: software foundation)? license(?: version| v)?(?: 2)?"),
    ("php-3.01", "php", r"php license(?: version| v)?(?: 3 01?)?"),
    ("ruby", "ruby", r"ruby license"),
    ("openssl", "openssl", r"openssl license"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)? license"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("afl-3.0", "academic free", r"academic free license(?: version| v)?(?: 3 0)?"),
    ("osl-3.0", "open software", r"open software license(?: version| v)?(?: 3 0)?"),
    ("cecill", "cecill", r"cecill(?: [bc])?(?: license)?"),
    ("w3c", "w3c", r"w3c(?: software)?(?: notice and)? license"),
    ("x11", "x11", r"x11 license"),
    ("upl-1.0", "universal permissive", r"universal permissive license(?: version| v)?(?: 1 0)?"),
    ("openrail", "openrail", r"(?:creativeml |bigscience )?openrail(?: [+ms]+)?(?: license)?"),
    ("public-domain", "public domain", r"(?:in|into|to) the public domain"),
    ("proprietary", "all rights reserved", r"all rights reserved"),
    ("proprietary", "confidential", r"(?:proprietary and confidential|confidential and proprietary)"),
)

#: Forms in which a licence is named, the surest first: what stands before the name, and confidence.
FORMS = (
    (r"spdx license identifier ", 1.0),
    (r"(?:licen[cs]ed|released|distributed|published|available|provided|redistribute it|use it) under (?:the |a |an )?(?:terms (?:and conditions )?of (?:the |a |an )?)?", 0.95),
    (r"(?:subject to|see|governed by|conditions of|copy of) (?:the )?(?:terms of (?:the )?)?", 0.85),
    (r"", 0.7),
)


class Signature(NamedTuple):
    """A rule: applied to texts that hold ``keyword``, in the order of the list."""

    label: str
    keyword: str
    pattern: str
    confidence: float


def signatures() -> list[Signature]:
    """Every licence in every form; sure forms come first, and within a form the more specific names."""
    return [Signature(label, keyword, f" {before}{name}(?= )", sure) for before, sure in FORMS for label, keyword, name in LICENSES]


def phrase_places(words: Column, phrase: str) -> Column:
    """Numbers of the words at which the words of ``phrase`` stand one after the other."""
    parts = phrase.split()
    # The last word is the rarest; the others are looked at only where it stands.
    ends = F.filter(F.sequence(F.lit(0), F.size(words)), lambda i: F.get(words, i) == parts[-1])
    starts = F.transform(ends, lambda i: i - (len(parts) - 1))
    follows = lambda n: lambda i: (i >= 0) & (F.get(words, i + n) == parts[n])
    for n in range(len(parts) - 1):
        starts = F.filter(starts, follows(n))
    return starts


def scan_licenses(docs: DataFrame, rules: list[Signature] | None = None, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Every row of ``docs`` with the licences that its whole text names.

    Adds n_words long; places array of (at int, label), the word number of each
    listed phrase; detections array of (label, phrase, times, confidence), what each
    rule matched first and how often. Columns of those names are replaced. Null and
    empty texts have no words, places or detections.
    """
    rules = signatures() if rules is None else rules
    results = ("n_words", "places", "detections")
    others = [F.col(c) for c in docs.columns if c not in results]
    lower = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    found = docs.select(*others, lower.alias("_lower")).withColumn("n_words", F.regexp_count("_lower", F.lit(WORD)).cast("long"))

    joined = F.concat(F.lit(" "), F.regexp_replace("_lower", f"{NOT_WORD}+", " "), F.lit(" "))
    found = found.withColumn("_words", joined).drop("_lower")

    # Only texts that hold a phrase are split to find its place.
    held = F.lit(False)
    for phrase in phrases:
        held = held | F.contains("_words", F.lit(f" {' '.join(phrase.split())} "))
    words = F.filter(F.split("_words", " +"), lambda w: w != "")
    found = found.withColumn("_each", F.when(held, words))
    labelled = lambda label: lambda i: F.struct(i.alias("at"), F.lit(label).alias("label"))
    places = [F.transform(phrase_places(F.col("_each"), phrase), labelled(label)) for phrase, label in phrases.items()]
    none = "array<struct<at:int,label:string>>"
    found = found.withColumn("places", F.coalesce(F.concat(*places), F.array().cast(none))).drop("_each")

    # Each keyword is sought once, however many rules it has.
    by_keyword: dict[str, list[Column]] = {}
    for at, rule in enumerate(rules):
        marked = rule._replace(pattern=rule.pattern.replace(" ", f"[ {MARK}]"))
        fields = [F.lit(at).alias("at"), *(F.lit(v).alias(k) for k, v in marked._asdict().items())]
        by_keyword.setdefault(rule.keyword, []).append(F.struct(*fields))
    listed = F.array(*(F.struct(F.lit(keyword).alias("keyword"), F.array(*group).alias("rules")) for keyword, group in by_keyword.items()))
    active = F.array_sort(F.flatten(F.transform(F.filter(listed, lambda k: F.contains("_words", k["keyword"])), lambda k: k["rules"])))
    detections = "array<struct<label:string,phrase:string,times:int,confidence:double>>"
    start = F.struct(F.col("_words").alias("left"), F.array().cast(detections).alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        text, pattern = state["left"], rule["pattern"]
        matches = F.regexp_extract_all(text, pattern, F.lit(0))

        def report(fresh: Column) -> Column:
            match = F.struct(
                rule["label"].alias("label"),
                F.trim(F.translate(F.get(fresh, F.lit(0)), MARK, " ")).alias("phrase"),
                F.size(fresh).alias("times"),
                rule["confidence"].alias("confidence"),
            )
            between = F.split(text, pattern)
            marked = F.zip_with(between, matches, lambda b, m: F.concat(b, F.coalesce(F.translate(m, " ", MARK), F.lit(""))))
            return F.when(F.size(fresh) > 0, F.struct(F.array_join(marked, "").alias("left"), F.array_append(state["found"], match).alias("found"))).otherwise(state)

        reported = F.get(F.transform(F.array(F.filter(matches, lambda m: F.contains(m, F.lit(" ")))), report), F.lit(0))
        return F.when(F.regexp_like(text, pattern), reported).otherwise(state)

    folded = F.aggregate(active, start, apply, lambda state: state["found"])
    return found.withColumn("detections", folded).drop("_words")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels and phrase places of all ``documents``."""
    found = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    names = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").cast("long").alias("first_word"),
        F.array_max("places.at").cast("long").alias("last_word"),
        names(F.col("places.label")).alias("base_labels"),
        names(F.concat("places.label", "detections.label")).alias("labels"),
        F.coalesce(F.array_max("detections.confidence"), F.when(F.size("places") > 0, 0.5), F.lit(0.0)).alias("score"),
    )
