"""Keeping the metric store current while export slices stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bugscope import rules
from bugscope.operators.language import LanguageModel
from bugscope.plans.profile import profile_entries, profile_from_entries, read_store, write_profile
from bugscope.sources.tables import BUG_ROWS_SCHEMA
from bugscope.sources.writers import read_batches, stage, table_exists, write_batch
from bugscope.streaming.common import file_stream, newest_per_dataset, run_until_caught_up

ENTRY_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("dataset", T.StringType()),
])
DATASET_SCHEMA = T.StructType([T.StructField("dataset", T.StringType())])

#: Scalars that a profile derives from its other counts.
DERIVED_METRICS = ("bugs_invalid", "italian_users")
#: Batch id of the counts that a dataset had in the store before its first batch.
STORED_BATCH = -1


def entries_of_stored(stored: DataFrame) -> DataFrame:
    """The entry counts behind stored profiles, to go on counting from. Fails
    for a dataset whose profile lacks scalars, as its history is unknown."""
    scalars = F.count_if(F.col("key").isNull() & F.col("qualifier").isin(*rules.SCALAR_METRICS))
    partial = stored.groupBy("dataset").agg(scalars.alias("n")).where(F.col("n") < len(rules.SCALAR_METRICS))
    names = [r["dataset"] for r in partial.orderBy("dataset").limit(5).collect()]
    if names:
        raise ValueError(f"stored profiles are incomplete; profile these datasets again first: {', '.join(names)}")
    return stored.where(~F.col("qualifier").isin(*DERIVED_METRICS)).select(F.col("qualifier").alias("metric"), "key", "n", "dataset")


def stream_profile_refresh(spark: SparkSession, source: str, entries: str, store: str, checkpoint: str,
                           lexicon: DataFrame, model: LanguageModel, glob: str = "*.parquet",
                           max_files: int | None = None) -> None:
    """For each batch of slices, re-profile only the datasets they touch and
    replace those datasets in ``store``.

    Every profile metric is a sum over rows, except the lexicon count, which
    is read off the assignee histogram. So a batch does not rescan earlier
    slices: it counts its own rows, adds the running counts its datasets had
    after their last batch, writes the new running counts under its batch id
    in ``entries`` and derives the profile from them. A dataset that the store
    holds already, from a batch profile of earlier slices, goes on from the
    stored counts. These are copied, and the dataset is listed, before the store
    changes, so a replayed batch never takes its own first attempt for history.
    The work per batch grows with the slices and the touched
    datasets' distinct keys, not with the history. A replayed batch starts
    again from the same earlier counts and overwrites its own output, so a
    restart changes nothing."""
    seeded = f"{entries}-seeded"

    def batch(df: DataFrame, batch_id: int) -> None:
        fresh = stage(spark, profile_entries(df, model), f"{entries}-staging/{batch_id}/fresh")
        touched = fresh.select("dataset").distinct()
        known = read_batches(spark, seeded, DATASET_SCHEMA).select("dataset").distinct()
        new = stage(spark, touched.join(known, "dataset", "left_anti"), f"{entries}-staging/{batch_id}/new")
        if table_exists(spark, store):
            write_batch(entries_of_stored(read_store(spark, store).join(new, "dataset", "left_semi")), entries, STORED_BATCH, ("dataset",))
        write_batch(new, seeded, batch_id)
        before = newest_per_dataset(spark, entries, ENTRY_SCHEMA, touched, batch_id)
        totals = before.unionByName(fresh).groupBy("dataset", "metric", "key").agg(F.sum("n").cast("long").alias("n"))
        write_batch(totals, entries, batch_id, ("dataset",))
        current = read_batches(spark, entries, ENTRY_SCHEMA).filter(F.col("batch_id") == batch_id)
        write_profile(profile_from_entries(current.drop("batch_id"), lexicon), store)

    run_until_caught_up(file_stream(spark, source, BUG_ROWS_SCHEMA, glob, max_files), checkpoint, batch)
