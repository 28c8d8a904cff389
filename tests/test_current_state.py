"""Merging export slices into the table of current bug states."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bugscope.operators.rows import profiled_rows
from bugscope.operators.state import latest_state
from bugscope.plans import state
from bugscope.plans.state import read_current_state, upsert_current_state
from bugscope.session import fresh_dir
from bugscope.sources.tables import BUG_ROWS_SCHEMA
from bugscope.sources.writers import write_batch

from tests.compare import canon
from tests.rows import bug_rows


def rows(spark, *data):
    """Made-up bug rows from (bug, file, status, day of change, day of download)."""
    day = lambda n: dt.datetime(2016, 1, n)
    return spark.createDataFrame([(b, f"{f}.csv", "p", None, "u", s, None, "x", day(c), day(d)) for b, f, s, c, d in data], BUG_ROWS_SCHEMA)


def test_repeats_late_slices_parts_and_stopped_merges(spark):
    table = f"{fresh_dir(spark, 'test-merge')}/state"
    first = rows(spark, (1, "a", "NEW", 2, 5), (1, "a", "NEW", 2, 5), (2, "a", "NEW", 3, 5), (1, "b", "NEW", 1, 5))
    newer = rows(spark, (1, "a", "FIXED", 6, 7), (3, "a", "NEW", 6, 7))
    older = rows(spark, (1, "a", "OLD", 1, 1), (2, "a", "OLD", 1, 1))
    rest = rows(spark, (2, "a", "NEW", 4, 5))  # of the first slice, arriving later
    everything = None

    def check(*slices):
        nonlocal everything
        for s in slices:
            upsert_current_state(spark, table, s)
        want = latest_state(profiled_rows(everything))
        assert canon(read_current_state(spark, table).select(*want.columns).collect()) == canon(want.collect())

    everything = first
    check(first)
    check(first, first)
    everything = first.union(newer)
    check(newer, first)
    everything = everything.union(older)
    check(older)
    everything = everything.union(rest)
    check(rest, rest, first)

    # A merge that stopped after writing states but before it was listed stays unseen.
    half = read_current_state(spark, table).withColumn("status", F.lit("HALF"))
    write_batch(half, f"{table}/states", 1000, ("dataset",))
    check()
    check(newer)


def test_counts_of_a_stopped_merge_are_not_taken_for_another_one(spark, monkeypatch):
    table = f"{fresh_dir(spark, 'test-stopped')}/state"
    older = rows(spark, (1, "a", "NEW", 1, 1), (7, "b", "NEW", 1, 1))
    newer = rows(spark, (1, "a", "FIXED", 6, 7), (3, "a", "NEW", 6, 7))
    upsert_current_state(spark, table, older)

    def stop(df, path, *args):
        write_batch(df, path, *args)
        if path.endswith("/applied"):
            raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(state, "write_batch", stop)
        with pytest.raises(InterruptedError):
            upsert_current_state(spark, table, newer)
    for part, known in ((older, older), (newer, older.union(newer)), (newer, older.union(newer))):
        upsert_current_state(spark, table, part)
        want = latest_state(profiled_rows(known))
        assert canon(read_current_state(spark, table).select(*want.columns).collect()) == canon(want.collect())


def test_merging_leaves_the_rows_of_a_dataset_in_many_tasks(spark, tmp_path, monkeypatch):
    plans = []

    def write(df, table, *args):
        if table.endswith("/states"):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_batch(df, table, *args)

    monkeypatch.setattr(state, "write_batch", write)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for _ in range(2):
            state.upsert_current_state(spark, f"{tmp_path}/table", bug_rows(spark))
        plans.append(state.read_current_state(spark, f"{tmp_path}/table")._jdf.queryExecution().executedPlan().toString())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # A join by sorting would bring all rows of a dataset together.
    assert len(plans) == 3 and not any("SortMergeJoin" in p for p in plans)


def test_a_first_merge_compares_with_nothing_and_finds_its_datasets_once(spark, tmp_path, monkeypatch):
    plans = {}

    def write(df, table, *args):
        plans[table.rpartition("/")[2]] = df._jdf.queryExecution().optimizedPlan().toString()
        return write_batch(df, table, *args)

    monkeypatch.setattr(state, "write_batch", write)
    nameless = (9, None, "p", None, "u", "NEW", None, "x", dt.datetime(2016, 1, 1), dt.datetime(2016, 1, 2))
    slices = bug_rows(spark, [nameless, nameless])
    state.upsert_current_state(spark, f"{tmp_path}/table", slices)
    assert "Join" not in plans["applied"]
    assert plans["states"].count("Join") == 1 and "Aggregate" not in plans["merges"]
    # Rows without an export file belong to no dataset.
    want = latest_state(profiled_rows(slices.where("export_file is not null")))
    assert canon(read_current_state(spark, f"{tmp_path}/table").select(*want.columns).collect()) == canon(want.collect())
