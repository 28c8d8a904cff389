"""Queries over a few made-up rows, with their results worked out by hand."""

import datetime as dt

import pytest

from bugscope.plans import profiling, quality, state
from bugscope.session import fresh_dir
from bugscope.sources.tables import BUG_ROWS_SCHEMA

DAY = dt.datetime
FETCHED = DAY(2017, 1, 1)

# A repeated row, a bug in two states, NULL, empty and blank values, and a row without change time.
ROWS = [
    (1, "/x/a.csv", "Editor", "Core", "pat", "NEW", None, "Heap overflow in foo_bar ()", DAY(2015, 1, 1), FETCHED),
    (1, "/x/a.csv", "Editor", "Core", "pat", "NEW", None, "Heap overflow in foo_bar ()", DAY(2015, 1, 1), FETCHED),
    (2, "/x/a.csv", "editor", None, "pat", "NEW", None, "disk full", DAY(2015, 2, 1), FETCHED),
    (2, "/x/a.csv", "editor", "", "sara", "RESOLVED", "FIXED", "Disk  full ", DAY(2015, 2, 3, 12), FETCHED),
    (3, "/x/a.csv", " ", "Core", None, "NEW", "", None, DAY(2016, 3, 1), FETCHED),
    (4, "/x/a.csv", None, "Core", "", "VERIFIED", "FIXED", "  ", DAY(2016, 3, 1), FETCHED),
    (5, "b.csv.bz2", "Editor", "core", "pat", "NEW", None, "disk full", DAY(2015, 1, 1), FETCHED),
    (6, "b.csv.bz2", "Editor", "core", "pat", "NEW", None, "late", None, FETCHED),
]

EXPECTED = {
    profiling.category_overlap: [("a", 0, 2), ("a", 1, 2), ("a", 2, 2), ("b", 1, 1)],
    profiling.yearly_category_trend: [("a", 2015, "io", 2), ("a", 2015, "memory", 2), ("a", 2015, "security", 2), ("b", 2015, "io", 1)],
    profiling.resolution_status_matrix: [
        ("a", "NEW", None, 3), ("a", "NEW", "", 1), ("a", "RESOLVED", "FIXED", 1), ("a", "VERIFIED", "FIXED", 1), ("b", "NEW", None, 1),
    ],
    profiling.component_hotspots: [
        ("a", "", "core", 1, 100.0), ("a", " ", "core", 1, 100.0), ("a", "editor", "", 2, 50.0), ("a", "editor", "core", 2, 50.0), ("b", "editor", "core", 1, 100.0),
    ],
    quality.field_completeness: [
        ("a", "product", 6, 1, 0, 1, 0), ("a", "component", 6, 1, 1, 0, 0), ("a", "assignee", 6, 1, 1, 0, 0), ("a", "status", 6, 0, 0, 0, 0),
        ("a", "resolution", 6, 3, 1, 0, 0), ("a", "summary", 6, 1, 0, 1, 1), ("a", "changed", 6, 0, 0, 0, 0),
        ("b", "product", 2, 0, 0, 0, 0), ("b", "component", 2, 0, 0, 0, 0), ("b", "assignee", 2, 0, 0, 0, 0), ("b", "status", 2, 0, 0, 0, 0),
        ("b", "resolution", 2, 2, 0, 0, 0), ("b", "summary", 2, 0, 0, 0, 0), ("b", "changed", 2, 1, 0, 0, 0),
    ],
    quality.product_case_variants: [("a", "editor", ["Editor", "editor"], 4)],
    quality.export_duplication: [("a", 6, 5, 1, 4, 1), ("b", 2, 2, 0, 2, 0)],
    quality.duplicate_summaries: [("disk full", 2, 2)],
    profiling.top_functions_per_product: [("a", "editor", 1, "foo_bar ", 2)],
    state.assignee_workload: [("", 1, 0, 0, 1, 1), ("pat", 2, 2, 0, 0, 2), ("sara", 1, 0, 1, 1, 1)],
    profiling.product_trend: [("a", "editor", "2015", 4), ("a", "", "2016", 1), ("a", " ", "2016", 1), ("b", "editor", "2015", 1)],
    profiling.assignee_load_by_year: [("pat", "2015", 4, 2), ("sara", "2015", 1, 1), ("", "2016", 1, 1)],
    state.time_to_close: [("a", 2015, 1, 2.5)],
    state.open_backlog: [("a", DAY(2015, 1, 1).date(), 1, 1, 0)]
    + [("a", dt.date(2015 + (m > 12), (m - 1) % 12 + 1, 1), 2, 1, 1) for m in range(2, 15)]
    + [("a", dt.date(2016, 3, 1), 4, 2, 1), ("b", dt.date(2015, 1, 1), 1, 1, 0)],
}


@pytest.fixture(scope="module")
def folder(spark):
    path = fresh_dir(spark, "test-expected")
    spark.createDataFrame(ROWS, BUG_ROWS_SCHEMA).write.parquet(f"{path}/bug_rows.parquet")
    return path


@pytest.mark.parametrize("query", EXPECTED, ids=lambda q: q.__name__)
def test_small_tables(spark, folder, query):
    got = [tuple(r) for r in query(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(EXPECTED[query], key=repr)


def test_keyword_hits(spark, folder):
    got = [tuple(r) for r in profiling.keyword_hits(spark, folder).collect()]
    assert {r for r in got if r[3]} == {("a", "security", "overflow", 2), ("a", "memory", "heap", 2), ("a", "io", "disk", 2), ("b", "io", "disk", 1)}
    assert len(got) == 2 * 30
