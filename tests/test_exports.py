"""Parsing raw export files and ingesting them into a table by dataset."""

import bz2
import os

# Made-up export lines: a header, well-formed rows and every kind of malformed row.
LINES = [
    '"Bug ID","Product","Component","Assignee","Status","Resolution","Summary","Changed"',
    '7,"Editor","Core","pat","NEW"," ---","keys ""a"",""b"" leak memory","2016-01-01 10:00:00"',
    '8,"Editor","Import, export","sara","NEW"," ---","ok","2016-01-01 10:00:00"',
    '9,"Editor","Core"',
    '10,"Editor","Core","pat","NEW"," ---","date only","2016-01-01"',
    '"11","Editor","Core","pat","NEW"," ---","quoted id","2016-01-01 10:00:00"',
    '12,"Editor","Core","pat","NEW"," ---","path C:\\","2016-01-01 10:00:00"',
    '13,"Editor","Core","pat","NEW"," ---",unquoted "q" text,"2016-02-30 10:00:00"',
    '14,"Editor","Core","pat","NEW",,unquoted "q" text,"2016-02-28 10:00:00"',
    '',
    'BUG15,"Editor","Core","pat","NEW"," ---","x","2016-02-28 10:00:00"',
    '16,"Editor","Core","pat","NEW"," ---","x","2016-02-28 10:00:00","extra"',
    '17,"Ed"x,"Core","pat","NEW"," ---","x","2016-02-28 10:00:00"',
    '99999999999999999999,"Editor","Core","pat","NEW"," ---","x","2016-02-28 10:00:00"',
]


def lines_df(spark, file="incoming/alpha.csv"):
    return spark.createDataFrame([(file, i + 1, l) for i, l in enumerate(LINES)], "export_file string, line_no long, line string")


def write_files(folder, compress):
    os.makedirs(folder, exist_ok=True)
    text = "\n".join(LINES) + "\n"
    plain = os.path.join(folder, "alpha.csv")
    with open(plain, "w", encoding="utf-8") as f:
        f.write(text)
    packed = os.path.join(folder, "beta.csv.bz2")
    if compress:
        with bz2.open(packed, "wt", encoding="utf-8") as f:
            f.write(text.replace("\n", "\r\n"))
    return plain, packed


def test_lexicon_text_file(spark, tmp_path):
    from bugscope.operators.people import lexicon_tokens
    from bugscope.sources.tables import read_lexicon_text

    path = tmp_path / "names.txt"
    path.write_text("Marco\n MARCO\nmarco\n\nDE LUCA\n", encoding="utf-8")
    got = sorted(r["token"] for r in lexicon_tokens(read_lexicon_text(spark, str(path))).collect())
    assert got == ["", " marco", "de luca", "marco"]
