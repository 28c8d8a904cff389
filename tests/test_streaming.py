"""Streaming jobs: slices arriving over several runs end where a batch job ends."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from bugscope.operators import counts
from bugscope.plans.state import read_current_state
from bugscope.session import fresh_dir

from tests.compare import canon
from tests.conftest import data_root


def slices(spark, n=3):
    """The small bug table cut into ``n`` slices by fetch time, oldest first."""
    rows = spark.read.parquet(f"{data_root()}/sf0.001/bug_rows.parquet")
    bounds = rows.select(F.percentile_approx("fetched_at", [i / n for i in range(1, n)], 10000).alias("q")).collect()[0]["q"]
    parts, lower = [], None
    for upper in [*bounds, None]:
        part = rows
        if lower is not None:
            part = part.filter(F.col("fetched_at") >= lower)
        if upper is not None:
            part = part.filter(F.col("fetched_at") < upper)
        parts.append(part)
        lower = upper
    return rows, parts


def land(part, folder, i):
    part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp-{i}")
    (name,) = [f for f in os.listdir(f"{folder}/tmp-{i}".replace("file:", "")) if f.endswith(".parquet")]
    os.rename(f"{folder}/tmp-{i}/{name}".replace("file:", ""), f"{folder}/slice-{i:03d}.parquet".replace("file:", ""))


def local(path):
    return path.replace("file:", "")


def test_profile_refresh_touches_only_new_datasets(spark):
    from bugscope.operators.language import train
    from bugscope.plans.profile import dataset_profile, read_store, write_profile
    from bugscope.streaming import refresh

    from tests.rows import lexicon

    work = local(fresh_dir(spark, "test-refresh"))
    source = f"{work}/source"
    os.makedirs(source)
    rows = spark.read.parquet(f"{data_root()}/sf0.001/bug_rows.parquet")
    model = train(spark.createDataFrame(
        [("en", "the window does not open"), ("it", "la finestra non si apre")], "lang string, text string"))
    store = f"{work}/store"
    # A dataset that the stream never touches must survive unchanged.
    other = rows.filter(F.col("export_file").contains("tern")).withColumn("export_file", F.lit("kept.csv"))
    write_profile(dataset_profile(other, lexicon(spark), model), store)
    kept_before = read_store(spark, store).filter(F.col("dataset") == "kept").drop("written_at").collect()
    _, parts = slices(spark, 2)
    for i, part in enumerate(parts):
        land(part, source, i)
        refresh.stream_profile_refresh(spark, source, f"{work}/entries", store, f"{work}/cp", lexicon(spark), model,
                                       glob="slice-*.parquet")
    got = read_store(spark, store).drop("written_at")
    want = dataset_profile(rows, lexicon(spark), model).select("family", F.col("metric").alias("qualifier"), "key", "n", "dataset")
    assert canon(got.filter(F.col("dataset") != "kept").select(*want.columns).collect()) == canon(want.collect())
    assert canon(got.filter(F.col("dataset") == "kept").collect()) == canon(kept_before)


def test_profile_refresh_goes_on_from_the_stored_profile(spark):
    from bugscope.operators.language import train
    from bugscope.plans.profile import dataset_profile, read_store, write_profile
    from bugscope.streaming import refresh

    from tests.rows import lexicon

    work = local(fresh_dir(spark, "test-refresh-history"))
    source, store = f"{work}/source", f"{work}/store"
    os.makedirs(source)
    rows = spark.read.parquet(f"{data_root()}/sf0.001/bug_rows.parquet")
    model = train(spark.createDataFrame(
        [("en", "the window does not open"), ("it", "la finestra non si apre")], "lang string, text string"))
    _, parts = slices(spark, 3)
    write_profile(dataset_profile(parts[0], lexicon(spark), model), store)
    for i, part in enumerate(parts[1:]):
        land(part, source, i)
        refresh.stream_profile_refresh(spark, source, f"{work}/entries", store, f"{work}/cp", lexicon(spark), model,
                                       glob="slice-*.parquet")
    want = dataset_profile(rows, lexicon(spark), model).select("family", F.col("metric").alias("qualifier"), "key", "n", "dataset")
    assert canon(read_store(spark, store).select(*want.columns).collect()) == canon(want.collect())


@pytest.mark.parametrize("stored_before", [False, True])
def test_profile_refresh_counts_a_repeated_first_batch_once(spark, stored_before):
    from bugscope.operators.language import train
    from bugscope.plans.profile import dataset_profile, read_store, write_profile
    from bugscope.streaming import refresh

    from tests.rows import lexicon

    work = local(fresh_dir(spark, "test-refresh-replay"))
    source, store = f"{work}/source", f"{work}/store"
    os.makedirs(source)
    model = train(spark.createDataFrame([("en", "the window does not open"), ("it", "la finestra non si apre")], "lang string, text string"))
    rows, parts = slices(spark, 2)
    if stored_before:
        write_profile(dataset_profile(parts[0], lexicon(spark), model), store)
    land(parts[1], source, 0)
    for attempt in range(2):  # without its checkpoint the second run begins with the same batch again
        refresh.stream_profile_refresh(spark, source, f"{work}/entries", store, f"{work}/cp-{attempt}", lexicon(spark), model, glob="slice-*.parquet")
    want = dataset_profile(rows if stored_before else parts[1], lexicon(spark), model).select("family", F.col("metric").alias("qualifier"), "key", "n", "dataset")
    assert canon(read_store(spark, store).select(*want.columns).collect()) == canon(want.collect())
