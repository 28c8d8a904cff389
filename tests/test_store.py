"""The metric store: profiling writes, reruns, versions and runs."""

import datetime as dt

from pyspark.sql import functions as F

from bugscope import rules
from bugscope.operators import store as ops
from bugscope.operators.language import train
from bugscope.plans.profile import dataset_profile, read_store, write_profile
from bugscope.plans.report import build_report
from bugscope.session import fresh_dir
from bugscope.sources.tables import STORED_METRICS_SCHEMA

from tests.rows import bug_rows, lexicon


def tiny_model(spark):
    labelled = spark.createDataFrame(
        [("en", "the crash happens when the window opens"), ("it", "il programma si chiude quando apro la finestra")],
        "lang string, text string",
    )
    return train(labelled)


def test_profile_has_all_metrics_and_rewrites_idempotently(spark):
    path = f"{fresh_dir(spark, 'test-store')}/store"
    profile = dataset_profile(bug_rows(spark), lexicon(spark), tiny_model(spark)).cache()
    assert {r["metric"] for r in profile.select("metric").distinct().collect()} == set(rules.ALL_METRICS)
    write_profile(profile, path)
    first = read_store(spark, path).drop("written_at").collect()
    write_profile(profile.filter(F.col("dataset") == "beta"), path)
    second = read_store(spark, path).drop("written_at").collect()
    assert sorted(first, key=repr) == sorted(second, key=repr)
    scalars = {(r["dataset"], r["qualifier"]): r["n"] for r in second if r["key"] is None}
    assert scalars[("alpha", "bugs_invalid")] == 0 and scalars[("beta", "bugs_invalid")] == -1
    assert scalars[("alpha", "italian_users")] == 2


def test_report_identities_from_store(spark):
    path = f"{fresh_dir(spark, 'test-report')}/store"
    write_profile(dataset_profile(bug_rows(spark), lexicon(spark), tiny_model(spark)), path)
    report = build_report(read_store(spark, path)).collect()
    val = {(r["section"], r["key"]): r for r in report}
    total = val[("totals", "tot_bugs")]["n"]
    assert total == 9
    assert val[("resolution", "fixed")]["n"] + val[("resolution", "invalid")]["n"] == val[("totals", "bugs_closed")]["n"]
    assert sum(r["n"] for r in report if r["section"] == "year") == total
    assert sum(r["n"] for r in report if r["section"] == "hour") == total
    assert sum(r["n"] for r in report if r["section"] == "category") == total
    assert abs(val[("status", "open")]["pct"] - 44.444444) < 1e-4
    assert val[("resolution", "fixed")]["pct"] == 150.0
    assert abs(val[("lexicon", "matched")]["pct"] - 66.666666) < 1e-4
    tops = [r for r in report if r["section"] == "top_products"]
    assert [r["key"] for r in sorted(tops, key=lambda r: r["rank"])][:2] == ["editor", "mailer"]
    cross = {r["key"]: r["n"] for r in report if r["section"] == "cross_dataset_assignees"}
    assert cross == {"marco.rossi@example.org": 2, "pat": 2}


def cell(ds, q, key, n, minute):
    return (ds, rules.METRIC_FAMILIES[q], q, key, n, dt.datetime(2017, 1, 1, 0, minute))


def test_runs_versions_and_incomplete_datasets(spark):
    full = [cell("a", q, None if q in rules.SCALAR_METRICS else "k", 1, 0) for q in rules.ALL_METRICS]
    # A rerun of "a" that stopped after three metrics, and a dataset that never started.
    rerun = [cell("a", q, None if q in rules.SCALAR_METRICS else "k2", 5, 10) for q in rules.ALL_METRICS[:3]]
    stray = [cell("b", "bugs_per_user", "x", 3, 5)]
    store = spark.createDataFrame(full + rerun + stray, STORED_METRICS_SCHEMA)
    latest = {(r["dataset"], r["metric"]): (r["key"], r["n"]) for r in ops.metrics_latest(store).collect()}
    assert latest[("a", "tot_bugs")] == (None, 5) and latest[("a", "bugs_open")] == (None, 1)
    assert latest[("a", "bugs_per_function")] == ("k2", 5)
    incomplete = {r["dataset"]: (r["run_started"], r["missing"]) for r in ops.incomplete_runs(store).collect()}
    assert incomplete == {"a": (dt.datetime(2017, 1, 1, 0, 10), 14), "b": (None, 17)}
    view = ops.consistent_view(store).collect()
    assert len(view) == 17 and {r["n"] for r in view} == {1}


def test_dataset_without_change_times_gets_zero_scalars(spark):
    from tests.rows import FETCHED

    # A made-up export whose only row lacks a change time.
    extra = [(1, "empty.csv", "p", "c", "pat", "NEW", None, "heap", None, FETCHED)]
    profile = dataset_profile(bug_rows(spark, extra), lexicon(spark), tiny_model(spark))
    rows = profile.filter(F.col("dataset") == "empty").collect()
    assert sorted(r["metric"] for r in rows) == sorted(rules.SCALAR_METRICS)
    assert all(r["n"] == 0 and r["key"] is None for r in rows)


def test_incomplete_dataset_is_profiled_again(spark):
    from bugscope.plans.store import rerun_incomplete
    from bugscope.sources.writers import write_by_dataset

    # A made-up store where "alpha" stopped after two metrics and "beta" is complete.
    stopped = [cell("alpha", q, None, 1, 0) for q in rules.ALL_METRICS[:2]]
    full = [cell("beta", q, None if q in rules.SCALAR_METRICS else "k", 1, 0) for q in rules.ALL_METRICS]
    raw = spark.createDataFrame(stopped + full, STORED_METRICS_SCHEMA)
    path = f"{fresh_dir(spark, 'test-rerun')}/store"
    write_by_dataset(raw.select("family", "qualifier", "key", "n", "written_at", "dataset"), path)
    incomplete = ops.incomplete_runs(raw)
    assert [r["dataset"] for r in incomplete.collect()] == ["alpha"]
    rerun_incomplete(spark, path, incomplete, bug_rows(spark), lexicon(spark), tiny_model(spark))
    after = read_store(spark, path)
    assert ops.incomplete_runs(after).count() == 0
    assert after.filter((F.col("dataset") == "beta") & (F.col("n") == 1)).count() == 17
    totals = {r["qualifier"]: r["n"] for r in after.filter((F.col("dataset") == "alpha") & F.col("key").isNull()).collect()}
    assert totals["tot_bugs"] == 6


def test_stored_name_with_suffix_is_matched_and_unmatched_ones_are_returned(spark):
    from bugscope.plans.store import rerun_incomplete
    from bugscope.sources.writers import write_by_dataset

    # A made-up store whose stopped runs are named after files, one of them without bug rows.
    raw = spark.createDataFrame([cell(d, rules.ALL_METRICS[0], None, 1, 0) for d in ("alpha.csv", "gone.csv")], STORED_METRICS_SCHEMA)
    path = f"{fresh_dir(spark, 'test-rerun-names')}/store"
    write_by_dataset(raw.select("family", "qualifier", "key", "n", "written_at", "dataset"), path)
    missing = rerun_incomplete(spark, path, ops.incomplete_runs(raw), bug_rows(spark), lexicon(spark), tiny_model(spark))
    assert [r["dataset"] for r in missing.collect()] == ["gone.csv"]
    assert [r["dataset"] for r in ops.incomplete_runs(read_store(spark, path)).collect()] == ["gone.csv"]


def test_csv_report_keeps_keys(spark):
    from bugscope.plans.report import CSV_SCHEMA, publish_report, read_csv_report

    # Made-up keys that a CSV reader could change.
    keys = ["name ", " name", "", None, "two\nlines", 'say "x", y', "back\\slash", "\\N!"]
    report = spark.createDataFrame([("top", i, key, i, 0.5, None) for i, key in enumerate(keys)], CSV_SCHEMA)
    path = f"{fresh_dir(spark, 'test-csv-report')}/report"
    publish_report(report, path, "csv")
    publish_report(report, path, "csv")
    assert sorted(read_csv_report(spark, path).collect()) == sorted(report.collect())


def test_upsert_keeps_other_datasets(spark):
    from bugscope.plans import profile as plans
    from bugscope.sources.tables import read_stored_metrics

    from tests.compare import canon
    from tests.conftest import data_root

    folder = f"{data_root()}/sf0.001"
    merged = plans.metrics_upsert(spark, folder).cache()
    stored = read_stored_metrics(spark, folder)
    profiled = {r["dataset"] for r in plans.dataset_profiles(spark, folder).select("dataset").distinct().collect()}
    kept = stored.filter(~F.col("dataset").isin(list(profiled)))
    assert canon(merged.filter(~F.col("dataset").isin(list(profiled))).collect()) == canon(kept.collect())
    fresh = merged.filter(F.col("dataset").isin(list(profiled)))
    assert fresh.select("written_at").distinct().count() == 1
    scalars = fresh.filter(F.col("key").isNull()).groupBy("dataset").agg(F.count_distinct("qualifier").alias("q")).collect()
    assert {r["dataset"]: r["q"] for r in scalars} == {d: len(rules.SCALAR_METRICS) for d in profiled}


def test_share_labels_have_at_most_two_decimals(spark):
    from bugscope.plans.report import with_labels

    labels = {44.444444: "44.44%", 150.0: "150%", -11.111: "-11.11%", 0.5: "0.5%", 0.125: "0.12%", 0.375: "0.38%", -0.001: "-0%", 12345.0: "12345%", None: None}
    df = spark.createDataFrame([(pct,) for pct in labels], "pct double")
    assert {r["pct"]: r["pct_label"] for r in with_labels(df).collect()} == labels


def test_report_labels_without_bugs(spark):
    from bugscope.operators.store import report_labels

    empty = spark.createDataFrame([], "dataset string, metric string, key string, n long")
    rows = report_labels(empty).collect()
    assert len({r["share"] for r in rows}) == 10 and all(r["pct"] is None and r["label"] is None for r in rows)


def test_a_small_dataset_is_written_as_one_file(spark):
    from bugscope.sources.writers import write_by_dataset

    path = f"{fresh_dir(spark, 'test-files')}/store"
    rows = spark.range(0, 400, 1, 8).select((F.col("id") % 20).cast("string").alias("dataset"), F.col("id").alias("n"))
    write_by_dataset(rows, path)
    stored = spark.read.parquet(path)
    assert stored.count() == 400
    assert len(stored.inputFiles()) == 20
