"""Triage of bug reports against plain versions. All summaries are made up."""

import datetime as dt
import random
import re

import pytest

from bugscope.operators import triage
from bugscope.operators.rows import profiled_rows
from bugscope.operators.state import latest_state
from bugscope.operators.store import audit_metrics
from bugscope.sources.writers import stage

from tests.rows import FETCHED, bug_rows

DAY = dt.datetime(2015, 1, 1)


def row(bug_id, summary, status="NEW", resolution=None, assignee="pat", file="t.csv", changed=DAY):
    return (bug_id, file, "Editor", "Core", assignee, status, resolution, summary, changed, FETCHED)


def texts_near_each_other(seed: int) -> list[str]:
    """Texts of 1 to 60 words, each followed by copies with a few words left out, added or swapped."""
    rng = random.Random(seed)
    vocabulary = [f"word{i}" for i in range(90)]
    texts = []
    for size in [1, 3, 4, 5, 5, 8, 10, 12, 15, 16, 17, 19, 20, 21, 24, 25, 30, 60]:
        base = rng.sample(vocabulary, size)
        for _ in range(7):
            kept = [w for w in base if rng.random() > 0.08]
            texts.append(" ".join(kept + rng.sample(vocabulary, rng.randint(0, 1 + size // 8))))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [76, 80, 95, 100])
def test_likely_duplicates_equal_a_search_over_all_pairs(spark, percent):
    summaries = [*texts_near_each_other(percent), None, "", "a bc def", "word1  word1", "word1"]
    rows = [row(i, s, "NEW" if i % 3 else "RESOLVED") for i, s in enumerate(summaries)]
    rows += [rows[5], row(1, summaries[0], file="other.csv")]
    bugs = triage.worded_bugs(latest_state(profiled_rows(spark.createDataFrame(rows, bug_rows(spark).schema)))).persist()
    got = {r.bug_id: (r.original, r.similarity) for r in triage.likely_duplicates(bugs, triage.distinct_texts(bugs), percent).collect()}

    words = [{w for w in (s or "").split(" ") if len(w) > 3} for s in summaries]
    expected = {}
    for i, mine in enumerate(words):
        alike = [(-len(mine & other) / len(mine | other), j) for j, other in enumerate(words[:i]) if mine and other]
        alike = [a for a in alike if -a[0] >= percent / 100]
        if i % 3 and alike:
            expected[i] = (min(alike)[1], -min(alike)[0])
    assert got == expected
    assert len(got) > (1 if percent > 90 else 20)


def test_texts_of_one_template_make_no_pairs(spark):
    rows = [row(i, f"crash while saving large file{i} today") for i in range(40)]
    bugs = triage.worded_bugs(latest_state(profiled_rows(spark.createDataFrame([*rows, row(50, "crash while saving large today")], bug_rows(spark).schema))))
    found = triage.likely_duplicates(bugs, triage.distinct_texts(bugs).localCheckpoint())
    assert [tuple(r) for r in found.collect()] == [("t", 50, 0, 5 / 6)]
    # Only exact copies are joined, with the first bug that has their words.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_words_that_stand_together_are_kept_once(spark):
    """A call stack pasted into many summaries doesn't make every text as large as its stack."""
    stack = " ".join(f"frame{i}" for i in range(30))
    rows = [row(1, f"crash {stack}"), row(2, f"hang {stack}"), row(3, "hang again"), row(1, f"crash {stack}", file="u.csv")]
    texts = triage.distinct_texts(triage.worded_bugs(latest_state(profiled_rows(spark.createDataFrame(rows, bug_rows(spark).schema)))))
    kept = {(r.dataset, r.bug_id): (r["size"], sorted((m.uses, m.number) for m in r.marks)) for r in texts.collect()}
    assert kept == {("t", 1): (31, [(1, 1), (2, 30)]), ("t", 2): (31, [(2, 1), (2, 30)]), ("t", 3): (2, [(1, 1), (2, 1)]), ("u", 1): (31, [(1, 31)])}


def test_more_short_texts_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(triage, "LEFT", 10)
    # 20 texts leave 6 sets of words each: all five words, or four of them.
    rows = [row(i, f"crash while saving large file{i}") for i in range(20)]
    bugs = triage.worded_bugs(latest_state(profiled_rows(spark.createDataFrame(rows, bug_rows(spark).schema))))
    found = triage.likely_duplicates(bugs, triage.distinct_texts(bugs).localCheckpoint())
    assert found.collect() == []
    assert re.search(r"RepartitionByExpression \[dataset#\d+, head#\d+L\], 12\b", found._jdf.queryExecution().optimizedPlan().toString())


def test_bugs_without_dataset_or_in_another_one_repeat_none(spark):
    rows = [row(1, "crash while saving file"), row(2, "crash while saving file", file="u.csv"), row(3, "crash while saving file", file=None), row(4, "crash while saving file", file=None)]
    bugs = triage.worded_bugs(latest_state(profiled_rows(spark.createDataFrame(rows, bug_rows(spark).schema))))
    assert triage.likely_duplicates(bugs, triage.distinct_texts(bugs).localCheckpoint()).collect() == []


def test_similarity_must_be_within_reach_of_the_search(spark):
    with pytest.raises(ValueError):
        triage.likely_duplicates(None, None, 75)


def test_crash_stacks_ignore_addresses_case_and_repeats(spark):
    rows = [
        row(1, "Crash #0 0xab in buf_read () at a.c:1 #1 main (argc=1)"),
        row(1, "Crash #0 0xab in buf_read () at a.c:1 #1 main (argc=1)"),
        row(2, "Other text #0  0x12 in BUF_READ() at b.c:9 #1 main(", changed=dt.datetime(2016, 1, 1)),
        row(1, "#0 buf_read () #1 main ()", file="u.csv"),
        row(3, "#0 main () #1 main ()"), row(4, "#1 without a call"), row(5, None), row(6, ""),
    ]
    stacks = triage.crash_stacks(profiled_rows(spark.createDataFrame(rows, bug_rows(spark).schema)))
    assert {tuple(r) for r in stacks.collect()} == {
        ("buf_read main", 2, 3, 2, DAY, dt.datetime(2016, 1, 1)), ("main main", 2, 1, 1, DAY, DAY),
    }


def test_suggested_assignees_are_ranked_by_points_then_name(spark):
    fixed = dict(status="RESOLVED", resolution="FIXED")
    rows = [
        row(1, "free() after buf_read_line"), row(2, "nothing named"),
        row(3, "free() and buf_read_line", assignee="zoe", **fixed), row(4, "free()", assignee="bob", **fixed),
        row(5, "free() free()", assignee="Bob", **fixed), row(6, "free()", assignee=None, **fixed),
        row(7, "free()", assignee="eve", status="RESOLVED", resolution="INVALID"),
        row(8, "free()", assignee="eve", resolution="FIXED"), row(9, "free()", assignee="eve", file="u.csv", **fixed),
    ]
    states = latest_state(profiled_rows(spark.createDataFrame(rows, bug_rows(spark).schema)))
    got = sorted(tuple(r) for r in triage.suggest_assignees(states, 2).collect())
    assert got == [("t", 1, 1, "zoe", 2), ("t", 1, 2, "Bob", 1), ("t", 8, 1, "Bob", 1), ("t", 8, 2, "bob", 1)]


def test_names_of_functions_are_not_exchanged(spark, monkeypatch):
    kinds = set()

    def staged(session, df, path):
        kinds.update((c, kind) for c, kind in df.dtypes if c.startswith("function"))
        return stage(session, df, path)

    monkeypatch.setattr(triage, "stage", staged)
    fixed = dict(status="RESOLVED", resolution="FIXED")
    rows = [row(1, "free()"), row(2, "free()", **fixed), row(3, "free()", file=None), row(4, "free()", file=None, **fixed), row(5, None), row(6, "")]
    states = latest_state(profiled_rows(spark.createDataFrame(rows, bug_rows(spark).schema)))
    # Bugs without a dataset are neither asked for nor give points.
    assert [tuple(r) for r in triage.suggest_assignees(states).collect()] == [("t", 1, 1, "pat", 1)]
    assert kinds == {("functions", "array<bigint>"), ("function", "bigint")}


def test_long_stacks_leave_only_the_best_of_each_block(spark):
    """Many open bugs share a stack in part with many assignees: sums of all pairs are never exchanged."""
    rng = random.Random(3)
    names = [f"call_{i}_x" for i in range(30)]
    rows = [row(i, " ".join(rng.sample(names, rng.randint(1, 25))), assignee=f"dev{rng.randint(0, 60)}", **rng.choice([{}, dict(status="RESOLVED", resolution="FIXED")])) for i in range(300)]
    states = latest_state(profiled_rows(spark.createDataFrame(rows, bug_rows(spark).schema)))
    suggested = triage.suggest_assignees(states, 3, cells=400)
    got = {(r.bug_id, r["rank"]): (r.assignee, r.score) for r in suggested.collect()}

    expected = {}
    for bug in (r for r in rows if r[5] == "NEW"):
        scores = {}
        for other in (r for r in rows if r[5] != "NEW"):
            shared = len(set(bug[7].split()) & set(other[7].split()))
            if shared:
                scores[other[4]] = scores.get(other[4], 0) + shared
        for rank, (name, score) in enumerate(sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:3], 1):
            expected[bug[0], rank] = (name, score)
    assert got == expected
    plan = suggested._jdf.queryExecution().optimizedPlan().toString()
    assert "sum(points" not in plan


def test_audit_lists_only_broken_metrics(spark):
    whole = [(m, "k", 3) for m in ("bugs_per_year", "bugs_per_hour", "bugs_per_program", "bugs_per_component")]
    sound = [("tot_bugs", None, 3), *whole, ("bugs_per_user", None, 1), ("bugs_per_user", "pat", 2), ("italian_users", None, 2), ("bugs_closed", None, 1), ("bugs_fixed", None, 2), ("bugs_invalid", None, -1)]
    broken = [("tot_bugs", None, 3), *whole[1:], ("bugs_per_user", "pat", 3), ("italian_users", None, 2), ("bugs_open", None, 3), ("bugs_closed", None, 1)]
    cells = [("sound", *c) for c in sound] + [("broken", *c) for c in broken]
    latest = spark.createDataFrame(cells, "dataset string, metric string, key string, n long")
    assert {tuple(r) for r in audit_metrics(latest).collect()} == {
        ("broken", "bugs_per_year", 0, 3), ("broken", "italian_users", 2, 1), ("broken", "bugs_open", 3, 2), ("broken", "bugs_invalid", 0, 1),
    }
