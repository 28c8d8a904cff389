"""Assignees: lexicon matching, workloads and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugscope.functions import is_closed, is_fixed, is_open, name_tokens


def lexicon_tokens(lexicon: DataFrame) -> DataFrame:
    """Distinct lexicon entries after Unicode lower-casing, untrimmed. Entries
    with a space, an apostrophe or a non-ASCII letter stay, though no login
    token can equal them."""
    return lexicon.select(F.lower("token").alias("token")).filter(F.col("token").isNotNull()).distinct()


def assignee_rows(rows: DataFrame) -> DataFrame:
    """Row counts per dataset and exact assignee, NULL assignees left out."""
    return (
        rows.filter(F.col("assignee").isNotNull())
        .groupBy("dataset", "assignee")
        .agg(F.count(F.lit(1)).alias("bugs"))
    )


def lexicon_matches(rows: DataFrame, lexicon: DataFrame, prepared: bool = False, fold_case: bool = False) -> DataFrame:
    """Assignees with at least one login token equal to a lexicon entry.

    The rows are first reduced to distinct (dataset, assignee); only those are
    split into tokens and semi-joined with the lexicon. Returns dataset, assignee, the sorted matching
    tokens as ``names`` and the assignee's row count as ``bugs``. With
    ``prepared``, ``rows`` already holds one row per (dataset, assignee).
    With ``fold_case``, logins are lower-cased before they are split, so
    ``Giulia`` gives ``giulia`` instead of ``iulia``.
    """
    people = rows.select("dataset", "assignee", F.lit(None).cast("long").alias("bugs")) if prepared else assignee_rows(rows)
    login = F.lower("assignee") if fold_case else F.col("assignee")
    tokens = people.select("dataset", "assignee", "bugs", F.explode(name_tokens(login)).alias("token"))
    matched = tokens.join(lexicon_tokens(lexicon), "token", "left_semi")
    return matched.groupBy("dataset", "assignee").agg(
        F.array_sort(F.collect_list("token")).alias("names"),
        F.first("bugs").alias("bugs"),
    )


def lexicon_user_count(rows: DataFrame, lexicon: DataFrame, fold_case: bool = False) -> DataFrame:
    """Distinct lexicon-matched assignees per dataset, zero included.

    One aggregate to distinct (dataset, assignee) gives both the datasets, NULL
    assignees counting there, and the logins to match.
    """
    people = rows.groupBy("dataset", "assignee").agg(F.count(F.lit(1)).alias("bugs"))
    login = F.lower("assignee") if fold_case else F.col("assignee")
    tokens = people.select("dataset", "assignee", F.explode_outer(name_tokens(login)).alias("token"))
    known = lexicon_tokens(lexicon).withColumn("known", F.lit(True))
    per_person = tokens.join(known, "token", "left").groupBy("dataset", "assignee").agg(F.max("known").alias("known"))
    return per_person.groupBy("dataset").agg(F.count("known").alias("n"))


def assignee_workload(current: DataFrame) -> DataFrame:
    """Per exact assignee over current bug states: bugs, open, closed, fixed and
    the number of distinct datasets. The dataset count comes from a first
    aggregate by (assignee, dataset), so no distinct-count expansion is needed."""
    per_dataset = (
        current.filter(F.col("assignee").isNotNull())
        .groupBy("assignee", "dataset")
        .agg(
            F.count(F.lit(1)).alias("bugs"),
            F.count_if(is_open()).alias("open"),
            F.count_if(is_closed()).alias("closed"),
            F.count_if(is_fixed()).alias("fixed"),
        )
    )
    return per_dataset.groupBy("assignee").agg(
        F.sum("bugs").alias("bugs"),
        F.sum("open").alias("open"),
        F.sum("closed").alias("closed"),
        F.sum("fixed").alias("fixed"),
        F.count(F.lit(1)).alias("datasets"),
    )


def approx_distinct_assignees(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL assignees per dataset."""
    return rows.groupBy("dataset").agg(
        F.approx_count_distinct("assignee", rsd).cast("double").alias("assignees")
    )
