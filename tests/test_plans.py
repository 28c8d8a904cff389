"""Physical plans: built-in expressions only, pushed-down filters, broadcast and bounded top-k."""

import contextlib
import io

import pytest

from bugscope.plans import profiling, quality, state, store

from tests.conftest import data_root


def plan_of(df) -> str:
    """The physical plan as ``explain`` prints it (the final adaptive plan once
    the DataFrame has run)."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def small_folder() -> str:
    return f"{data_root()}/sf0.001"


@pytest.mark.parametrize("query", [
    profiling.status_counts, profiling.category_counts, profiling.count_by_function, profiling.product_vocabulary,
    profiling.lexicon_user_count, quality.late_rows, state.current_status_counts, store.top_k,
])
def test_no_python_in_plans(spark, query):
    plan = plan_of(query(spark, small_folder()))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_filter_and_columns_reach_the_scan(spark):
    plan = plan_of(profiling.status_counts(spark, small_folder()))
    assert "PushedFilters: [IsNotNull(changed)]" in plan
    assert "ReadSchema: struct<export_file:string,status:string,resolution:string,changed:timestamp_ntz>" in plan


def test_lexicon_is_broadcast(spark):
    df = profiling.lexicon_user_count(spark, small_folder())
    df.collect()
    assert "BroadcastHashJoin" in plan_of(df)


def test_top_k_limits_each_group_before_the_shuffle(spark):
    df = profiling.top_products_per_dataset(spark, small_folder())
    df.collect()
    assert "WindowGroupLimit" in plan_of(df)
