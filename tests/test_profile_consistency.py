"""The stored profile agrees with the per-dataset queries it summarises."""

from pyspark.sql import functions as F

from bugscope.plans import language, profile, profiling

from tests.conftest import data_root

PAIRS = {
    "bugs_per_year": profiling.count_by_year,
    "bugs_per_hour": profiling.count_by_hour,
    "bugs_per_program": profiling.count_by_product,
    "bugs_per_component": profiling.count_by_component,
    "bugs_per_user": profiling.count_by_assignee,
    "bugs_per_function": profiling.count_by_function,
    "bugs_languages": language.count_by_language,
}


def test_profile_matches_queries(spark):
    folder = f"{data_root()}/sf0.01"
    prof = profile.dataset_profiles(spark, folder).cache()
    scalars = {(r["dataset"], r["metric"]): r["n"] for r in prof.filter(F.col("key").isNull()).collect()}
    status = profiling.status_counts(spark, folder).collect()
    for r in status:
        assert scalars[(r["dataset"], "tot_bugs")] == r["total"]
        assert scalars[(r["dataset"], "bugs_open")] == r["open"]
        assert scalars[(r["dataset"], "bugs_closed")] == r["closed"]
        assert scalars[(r["dataset"], "bugs_fixed")] == r["fixed"]
        assert scalars[(r["dataset"], "bugs_invalid")] == r["invalid"]
    for r in profiling.category_counts(spark, folder).collect():
        for c in ("security", "memory", "io", "network"):
            assert scalars[(r["dataset"], f"{c}_bugs")] == r[c]
    for r in profiling.lexicon_user_count(spark, folder).collect():
        assert scalars[(r["dataset"], "italian_users")] == r["n"]
    for metric, query in PAIRS.items():
        got = sorted((r["dataset"], r["key"], r["n"]) for r in prof.filter(F.col("metric") == metric).collect())
        want = sorted((r["dataset"], r["key"], r["n"]) for r in query(spark, folder).collect())
        assert got == want, metric
    years = {}
    for r in prof.filter(F.col("metric") == "bugs_per_year").collect():
        years[r["dataset"]] = years.get(r["dataset"], 0) + r["n"]
    assert all(years[r["dataset"]] == r["total"] for r in status)
