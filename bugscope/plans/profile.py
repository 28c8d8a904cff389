"""The profiling job: 17 metrics per dataset, stored in the metric store.

One lazy plan computes every metric of every dataset in the input with two
passes over the bug rows. The first turns each row into metric entries
(one for all scalars, one per histogram and one per function mention) and
counts them in a single aggregate, partially on the map side; the lexicon count is then read off the assignee histogram, which
already holds each dataset's distinct assignees. The second pass scores the
distinct summaries for their language. The store is a Parquet table
partitioned by dataset; a run replaces the datasets it profiles and keeps the
others, in one write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bugscope import rules
from bugscope.functions import category_flag, hour_key, is_closed, is_fixed, is_open, summary_text, year_key
from bugscope.functions import function_name, raw_function_mentions
from bugscope.operators import language, people
from bugscope.operators.rows import profiled_rows, with_dataset
from bugscope.plans.language import trained_model
from bugscope.session import fresh_dir
from bugscope.sources.exports import TEXT_FIELDS, parse_lines
from bugscope.sources.tables import STORED_METRICS_SCHEMA, read_bug_rows, read_name_lexicon, read_stored_metrics
from bugscope.sources.writers import read_by_dataset, stage, write_by_dataset

STORE_SCHEMA = T.StructType([f for f in STORED_METRICS_SCHEMA.fields if f.name != "dataset"] +
                            [T.StructField("dataset", T.StringType())])



def _family(metric_col):
    expr = None
    for metric, family in rules.METRIC_FAMILIES.items():
        expr = (F.when(metric_col == metric, family) if expr is None else expr.when(metric_col == metric, family))
    return expr


SEEN = "_seen"


def metric_entries(bug_rows: DataFrame) -> DataFrame:
    """``(dataset, metric, key, n)`` for the ten scalars but the lexicon count
    and for six histograms, from one aggregate over the rows.

    A row with a change time emits the names of all scalars that it counts for
    as one key, its year, hour, product, component and assignee keys and one key
    per function mention. The place in that list tells the metric. A row without
    a change time emits only a marker, so that a dataset whose rows all lack one
    still gets zero scalars. Names of scalars are taken apart after the rows are
    counted: a scalar can have several entries, which add up."""
    text = F.col("text")
    scalars = {"bugs_fixed": is_fixed(), "bugs_open": is_open(), "bugs_closed": is_closed()}
    scalars |= {rules.CATEGORY_METRICS[c]: category_flag(text, kws) for c, kws in rules.CATEGORY_KEYWORDS.items()}
    keys = {
        "": F.concat_ws(" ", F.lit("tot_bugs"), *[F.when(flag, m) for m, flag in scalars.items()]),
        "bugs_per_year": year_key("changed"),
        "bugs_per_hour": hour_key("changed"),
        "bugs_per_program": F.coalesce(F.lower("product"), F.lit("")),
        "bugs_per_component": F.coalesce(F.lower("component"), F.lit("")),
        "bugs_per_user": F.coalesce(F.col("assignee"), F.lit("")),
    }
    functions = F.coalesce(raw_function_mentions(text), F.array().cast("array<string>"))
    prepared = with_dataset(bug_rows).select(
        "dataset", "changed", "product", "component", "assignee", "status", "resolution",
        summary_text("summary").alias("text"),
    )
    listed = F.when(F.col("changed").isNotNull(), F.concat(F.array(*keys.values()), functions)).otherwise(F.array(F.lit(SEEN)))
    place = F.least("place", F.lit(len(keys)))
    counted = (
        prepared.select("dataset", F.posexplode(listed).alias("place", "key"))
        .select("dataset", place.alias("place"), F.when(F.col("place") < len(keys), F.col("key")).otherwise(function_name("key")).alias("key"))
        .groupBy("dataset", "place", "key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    metric = F.array(*[F.lit(m) for m in [*keys, "bugs_per_function"]])[F.col("place")]
    scalar = F.col("place") == 0
    return counted.select(
        "dataset", F.explode(F.when(scalar, F.split("key", " ")).otherwise(F.array(metric))).alias("metric"),
        F.when(~scalar, F.col("key")).alias("key"), "n",
    )


def lexicon_count(entries: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(dataset, n)``: distinct lexicon-matched assignees, read from the
    assignee histogram. A NULL assignee is stored under the empty key, which
    has no token and so never matches."""
    people_ = entries.filter(F.col("metric") == "bugs_per_user").select("dataset", F.col("key").alias("assignee"))
    return people.lexicon_matches(people_, lexicon, prepared=True).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n")
    )


def language_entries(bug_rows: DataFrame, model: language.LanguageModel) -> DataFrame:
    """``(dataset, metric, key, n)`` for the language histogram."""
    return language.count_by_language(model, profiled_rows(bug_rows)).select(
        "dataset", F.lit("bugs_languages").alias("metric"), "key", "n"
    )


def profile_entries(bug_rows: DataFrame, model: language.LanguageModel) -> DataFrame:
    """Every count the profile is made of. They are all sums over rows, so
    the entries of two sets of rows add up to the entries of their union;
    only the lexicon count is derived later, from the assignee keys."""
    return metric_entries(bug_rows).unionByName(language_entries(bug_rows, model))


def profile_from_entries(entries: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The 17 metrics as ``(dataset, family, metric, key, n)`` from entry
    counts; ``key`` is NULL for scalars and every dataset gets all ten."""
    datasets = entries.select("dataset").distinct()
    counted = entries.filter(F.col("key").isNull() & (F.col("metric") != SEEN)).groupBy("dataset").pivot(
        "metric", ["tot_bugs", "bugs_fixed", "bugs_open", "bugs_closed", *rules.CATEGORY_METRICS.values()]
    ).agg(F.sum("n"))
    matched = lexicon_count(entries, lexicon).withColumnRenamed("n", "italian_users")
    wide = (
        datasets.join(counted, "dataset", "left").join(matched, "dataset", "left")
        .withColumn("bugs_invalid", F.coalesce(F.col("bugs_closed"), F.lit(0)) - F.coalesce(F.col("bugs_fixed"), F.lit(0)))
    )
    scalars = wide.select("dataset", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(None).cast("string").alias("key"),
                 F.coalesce(F.col(m), F.lit(0)).cast("long").alias("n"))
        for m in rules.SCALAR_METRICS
    ])))
    histograms = entries.filter(F.col("key").isNotNull())
    metrics = scalars.unionByName(histograms)
    return metrics.select("dataset", _family(F.col("metric")).alias("family"), "metric", "key", F.col("n").cast("long"))


def dataset_profile(bug_rows: DataFrame, lexicon: DataFrame, model: language.LanguageModel) -> DataFrame:
    """All 17 metrics of every dataset in ``bug_rows`` as
    ``(dataset, family, metric, key, n)``; ``key`` is NULL for scalars."""
    # The entry counts feed four consumers; writing them once keeps the rows
    # scanned once. They are small: one row per dataset and distinct key.
    spark = bug_rows.sparkSession
    entries = stage(spark, profile_entries(bug_rows, model), fresh_dir(spark, "profile-entries"))
    return profile_from_entries(entries, lexicon)


def as_store_rows(profile: DataFrame) -> DataFrame:
    """Profile rows in the store's layout, all stamped with one write time."""
    return profile.select(
        "family", F.col("metric").alias("qualifier"), "key", "n",
        F.localtimestamp().alias("written_at"), "dataset",
    )


def write_profile(profile: DataFrame, store: str) -> None:
    """Replace the profiled datasets in the store in one write."""
    write_by_dataset(as_store_rows(profile), store)


def profile_export_lines(lines: DataFrame, lexicon: DataFrame, model: language.LanguageModel, store: str) -> None:
    """Profile raw export ``lines`` (export_file, line_no, line) into the store.

    Malformed lines count for nothing, but an export that has only those is still
    profiled, with zero scalars."""
    parsed = parse_lines(lines)
    changed = F.when(F.col("accepted"), F.col("changed")).alias("changed")
    write_profile(dataset_profile(parsed.select("export_file", "bug_id", *TEXT_FIELDS, changed), lexicon, model), store)


def scalar_table(stored: DataFrame) -> DataFrame:
    """Stored scalars as one row per dataset and one column per metric."""
    scalars = stored.where(F.col("key").isNull())
    return scalars.groupBy("dataset").pivot("qualifier", list(rules.SCALAR_METRICS)).agg(F.first("n"))


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return read_by_dataset(spark, store, STORE_SCHEMA).select(*[f.name for f in STORED_METRICS_SCHEMA.fields])


def _profile_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    return dataset_profile(read_bug_rows(spark, folder), read_name_lexicon(spark, folder), trained_model(spark, folder))


def dataset_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The 17 metrics of every dataset of the folder's bug rows, not stored."""
    return _profile_of_folder(spark, folder)


def profile_export(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every dataset of the bug rows into a fresh store and read it back."""
    store = f"{fresh_dir(spark, 'profile')}/store"
    write_profile(_profile_of_folder(spark, folder), store)
    return read_store(spark, store)


def metrics_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Start a store from the stored metrics, merge in fresh profiles of the bug
    rows (whole datasets replaced, all others kept) and read the store back."""
    store = f"{fresh_dir(spark, 'upsert')}/store"
    write_by_dataset(read_stored_metrics(spark, folder).select(*[f.name for f in STORE_SCHEMA.fields]), store)
    write_profile(_profile_of_folder(spark, folder), store)
    return read_store(spark, store)
