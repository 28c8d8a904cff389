"""Per-dataset metrics on a hand-written pair of exports."""

import datetime as dt

from pyspark.sql import functions as F

from bugscope.functions import function_mentions
from bugscope.operators import counts, mentions, people, vocabulary
from bugscope.operators.rows import profiled_rows
from bugscope.plans.profile import metric_entries
from bugscope.sources.tables import BUG_ROWS_SCHEMA

from tests.rows import FETCHED, bug_rows, lexicon


def by_dataset(df, *cols):
    return {r["dataset"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_status_counts_keep_odd_definitions(spark):
    got = by_dataset(counts.status_counts(profiled_rows(bug_rows(spark))), "total", "open", "closed", "fixed", "invalid")
    assert got == {"alpha": (6, 2, 2, 2, 0), "beta": (3, 2, 0, 1, -1)}


def test_category_counts_match_substrings(spark):
    got = by_dataset(counts.category_counts(profiled_rows(bug_rows(spark))), "security", "memory", "io", "network")
    assert got == {"alpha": (1, 3, 1, 1), "beta": (1, 1, 1, 1)}


def test_rows_without_change_time_and_case_variants(spark):
    # A made-up row with no change time, and statuses that differ only by case or a blank.
    extra = [
        (7, "/exports/alpha.csv", "EDITOR", None, None, "new", None, None, None, FETCHED),
        (8, "/exports/alpha.csv", None, "", "pat ", "NEW ", "FIXED", "heap", dt.datetime(2016, 1, 1), FETCHED),
    ]
    rows = profiled_rows(bug_rows(spark, extra))
    got = by_dataset(counts.status_counts(rows), "total", "open", "closed", "fixed")
    assert got["alpha"] == (7, 2, 2, 3)
    products = {(r["dataset"], r["key"]): r["n"] for r in counts.count_by_product(rows).collect()}
    assert products[("alpha", "")] == 1 and ("alpha", "EDITOR") not in products
    components = {(r["dataset"], r["key"]): r["n"] for r in counts.count_by_component(rows).collect()}
    assert components[("alpha", "")] == 1
    users = {(r["dataset"], r["key"]): r["n"] for r in counts.count_by_assignee(rows).collect()}
    assert users[("alpha", "pat ")] == 1 and users[("alpha", "pat")] == 2


def merged(df):
    out = {}
    for r in df.collect():
        out[r["key"]] = out.get(r["key"], 0) + r["n"]
    return out


def test_merged_histograms(spark, monkeypatch):
    rows = profiled_rows(bug_rows(spark))
    assert merged(counts.count_by_year(rows)) == {"2013": 2, "2014": 1, "2015": 2, "2016": 4}
    assert merged(counts.count_by_product(rows)) == {"editor": 3, "mailer": 2, "panel": 2, "shell": 2}
    assert merged(counts.count_by_component(rows)) == {"general": 4, "core": 2, "ui": 2, "imap": 1}
    assert merged(mentions.count_by_function(rows)) == {"buf_read_line": 3, "free": 1, "free ": 1, "net_sock_open.": 1}


def test_hour_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        hours = merged(counts.count_by_hour(profiled_rows(bug_rows(spark))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert hours == {"00": 1, "02": 1, "09": 3, "14": 2, "23": 2}


def test_function_pattern_cases(spark):
    cases = {
        "g_object_unref ()": ["g_object_unref"],
        "g_free()": ["g_free"],
        "g_free": [],
        "free ()": ["free "],
        "foo(x)": [],
        "Foo::bar()": ["bar"],
        "gtk_widget_show.": ["gtk_widget_show."],
        "my_file_name.c": ["my_file_name.c"],
        "MAX_PATH_LEN": ["max_path_len"],
        "__init__": ["__init__"],
        "2d_draw_line": ["d_draw_line"],
        "2d_draw_line()": ["2d_draw_line"],
        "a_b_c^2": ["a_b_c^2"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["f"] for r in df.select("s", function_mentions(F.lower("s")).alias("f")).collect()}
    assert got == cases


def test_product_vocabulary(spark):
    rows = profiled_rows(bug_rows(spark))
    got = {(r["dataset"], r["product"]): r["words"] for r in vocabulary.product_vocabulary(rows).collect()}
    assert got[("alpha", "Editor")] == ["buf_read_line()", "overflow", "stack"]
    assert got[("alpha", "editor")] == ["double", "free", "free()", "free:", "then"]
    assert got[("alpha", "Panel")] == ['"dark"', "broken", "cheap", "g_free", "theme,"]
    assert got[("beta", "Shell")] == ["12345", "insecure", "internet", "over"]


def test_product_without_words_keeps_empty_list(spark):
    # Made-up rows: a NULL product and a product whose summary has only short words.
    extra = [
        (9, "gamma.csv", None, "x", "pat", "NEW", None, "a bb ccc", dt.datetime(2016, 1, 1), FETCHED),
        (10, "gamma.csv", "Tiny", "x", "pat", "NEW", None, None, dt.datetime(2016, 1, 1), FETCHED),
    ]
    rows = profiled_rows(bug_rows(spark, extra))
    got = {(r["dataset"], r["product"]): r["words"] for r in vocabulary.product_vocabulary(rows).collect()}
    assert got[("gamma", None)] == [] and got[("gamma", "Tiny")] == []


def test_lexicon_matching_tokenizes_without_lower_casing(spark):
    rows = profiled_rows(bug_rows(spark))
    got = by_dataset(people.lexicon_user_count(rows, lexicon(spark)), "n")
    assert got == {"alpha": (2,), "beta": (2,)}
    names = {(r["dataset"], r["assignee"]): r["names"] for r in people.lexicon_matches(rows, lexicon(spark)).collect()}
    assert names[("alpha", "marco.rossi@example.org")] == ["marco", "rossi"]
    assert ("alpha", "Giulia@example.org") not in names


def test_lexicon_matching_with_folded_case(spark):
    rows = profiled_rows(bug_rows(spark))
    got = by_dataset(people.lexicon_user_count(rows, lexicon(spark), fold_case=True), "n")
    assert got == {"alpha": (3,), "beta": (2,)}


def test_empty_dataset_still_gets_zero(spark):
    rows = profiled_rows(bug_rows(spark))
    assert by_dataset(people.lexicon_user_count(rows, spark.createDataFrame([], "token string")), "n") == {
        "alpha": (0,), "beta": (0,)
    }


def test_schema_is_explicit():
    assert [f.name for f in BUG_ROWS_SCHEMA.fields][:2] == ["bug_id", "export_file"]


def test_a_row_has_one_entry_for_all_its_scalars(spark):
    # A made-up row without a change time, in an export of its own.
    extra = [(7, "late.csv", "Editor", None, "pat", "NEW", None, "heap in free()", None, FETCHED)]
    entries = metric_entries(bug_rows(spark, extra))
    got = {}
    for r in entries.collect():
        got[r["dataset"], r["metric"], r["key"]] = got.get((r["dataset"], r["metric"], r["key"]), 0) + r["n"]
    assert {m: n for (d, m, k), n in got.items() if d == "alpha" and k is None} == {
        "tot_bugs": 6, "bugs_fixed": 2, "bugs_open": 2, "bugs_closed": 2,
        "security_bugs": 1, "memory_bugs": 3, "io_bugs": 1, "network_bugs": 1,
    }
    assert {k: n for (d, m, k), n in got.items() if d == "alpha" and m == "bugs_per_function"} == {
        "buf_read_line": 1, "free": 1, "free ": 1, "net_sock_open.": 1,
    }
    assert {k: n for k, n in got.items() if k[0] == "late"} == {("late", "_seen", None): 1}
    # Functions on single elements of an array would keep the plan from being compiled.
    assert "lambda" not in entries._jdf.queryExecution().optimizedPlan().toString()
