"""Queries that help to sort incoming bug reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bugscope.operators import triage
from bugscope.operators.rows import profiled_rows
from bugscope.plans.state import current_states
from bugscope.session import fresh_dir
from bugscope.sources.tables import read_bug_rows
from bugscope.sources.writers import stage


def crash_stacks(spark: SparkSession, folder: str) -> DataFrame:
    """Which crashes hit most bugs, by the call stacks pasted into summaries."""
    return triage.crash_stacks(profiled_rows(read_bug_rows(spark, folder)))


def likely_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each open bug, the earlier one it most likely repeats. Current bugs and their distinct
    texts are written once, as several steps read them."""
    work = fresh_dir(spark, "likely-duplicates")
    bugs = stage(spark, triage.worded_bugs(current_states(spark, folder)), f"{work}/bugs")
    texts = stage(spark, triage.distinct_texts(bugs), f"{work}/texts")
    return triage.likely_duplicates(bugs, texts)


def suggest_assignees(spark: SparkSession, folder: str) -> DataFrame:
    """Who could take each open bug, judging by the functions in bugs they fixed."""
    return triage.suggest_assignees(current_states(spark, folder))
