"""Clusters against a brute-force union-find, and sketches against exact counts."""

import pytest
from pyspark.sql import functions as F

from bugscope.operators.graph import function_clusters
from bugscope.operators.mentions import approx_top_functions, count_by_function, function_mentions
from bugscope.operators.people import approx_distinct_assignees
from bugscope.operators.rows import profiled_rows
from bugscope.plans import profiling
from bugscope.sources.tables import BUG_ROWS_SCHEMA, read_bug_rows

from tests.conftest import data_root
from tests.rows import FETCHED, ts


def brute_force_clusters(summaries):
    import re

    pattern = re.compile(r"[a-z_][a-z0-9]*_[a-z0-9_]*_[a-z0-9^.]*|[a-z0-9_]+ ?\(\)")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s in summaries:
        if not s:
            continue
        names = [m.replace("(", "").replace(")", "") for m in pattern.findall(s.lower())]
        for n in names:
            parent.setdefault(n, n)
        for a, b in zip(names, names[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_clusters_on_small_rows(spark):
    # Made-up summaries forming a chain a-b, b-c and a separate pair, plus a lone name.
    summaries = ["x a_b_c() and d_e_f()", "d_e_f() with g_h_i()", "zz_y_x() near yy_q_r()", "only k_l_m()", None, ""]
    data = [(i, "t.csv", "p", "c", "u", "NEW", None, s, ts("2016-01-01 00:00:00"), FETCHED) for i, s in enumerate(summaries)]
    rows = profiled_rows(spark.createDataFrame(data, BUG_ROWS_SCHEMA))
    got = {r["function"]: (r["cluster"], r["size"]) for r in function_clusters(rows).collect()}
    assert got == brute_force_clusters(summaries)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clusters_on_table(spark, scale):
    folder = f"{data_root()}/{scale}"
    rows = profiled_rows(read_bug_rows(spark, folder))
    summaries = [r["summary"] for r in rows.select("summary").collect()]
    got = {r["function"]: (r["cluster"], r["size"]) for r in profiling.function_cooccurrence_components(spark, folder).collect()}
    assert got == brute_force_clusters(summaries)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, scale):
    rows = profiled_rows(read_bug_rows(spark, f"{data_root()}/{scale}"))
    exact = {r["dataset"]: r["n"] for r in rows.groupBy("dataset").agg(F.count_distinct("assignee").alias("n")).collect()}
    for r in approx_distinct_assignees(rows).collect():
        assert abs(r["assignees"] - exact[r["dataset"]]) <= 0.05 * exact[r["dataset"]]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_top_functions_bounds(spark, scale):
    rows = profiled_rows(read_bug_rows(spark, f"{data_root()}/{scale}"))
    exact = {}
    for r in count_by_function(rows).collect():
        exact.setdefault(r["dataset"], {})[r["key"]] = r["n"]
    got = {}
    for r in approx_top_functions(rows).collect():
        got.setdefault(r["dataset"], []).append(r)
    for dataset, counts in exact.items():
        m = sum(counts.values())
        ordered = sorted(counts.values(), reverse=True)
        eleventh = ordered[10] if len(ordered) > 10 else 0
        returned = got.get(dataset, [])
        assert len(returned) <= 11
        names = {r["function"] for r in returned}
        for r in returned:
            assert abs(r["n"] - counts[r["function"]]) <= 0.005 * m
            assert counts[r["function"]] >= eleventh - 0.01 * m
        for f, c in counts.items():
            if c > eleventh + 0.01 * m:
                assert f in names
        assert [r["rank"] for r in sorted(returned, key=lambda r: r["rank"])] == list(range(1, len(returned) + 1))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quartiles_rank_error(spark, scale):
    rows = profiled_rows(read_bug_rows(spark, f"{data_root()}/{scale}"))
    values = {}
    for r in rows.select("dataset", "changed").collect():
        values.setdefault(r["dataset"], []).append(r["changed"])
    for r in profiling.approx_changed_quantiles(spark, f"{data_root()}/{scale}").collect():
        v = values[r["dataset"]]
        at_most = sum(1 for x in v if x <= r["changed"]) / len(v)
        below = sum(1 for x in v if x < r["changed"]) / len(v)
        assert below - 0.01 <= r["p"] <= at_most + 0.01


def test_mentions_keep_repeats(spark):
    data = [(1, "t.csv", "p", "c", "u", "NEW", None, "buf_read_line and buf_read_line", ts("2016-01-01 00:00:00"), FETCHED)]
    rows = profiled_rows(spark.createDataFrame(data, BUG_ROWS_SCHEMA))
    assert [r["function"] for r in function_mentions(rows).collect()] == ["buf_read_line", "buf_read_line"]
