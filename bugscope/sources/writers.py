"""Writing tables partitioned by dataset.

Reruns replace whole partitions: with dynamic partition overwrite only the
datasets present in the written DataFrame are replaced and all others stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_by_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the partitions of the datasets in ``df`` and keep the others.

    The rows of a dataset are brought together first, as every task writes a file
    for each dataset it has; only a large dataset stays in several tasks."""
    (
        df.hint("rebalance", "dataset").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dataset")
        .format(fmt)
        .save(path)
    )


def read_by_dataset(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`write_by_dataset` with an explicit schema
    (``dataset`` included), so dataset names are never re-typed."""
    return spark.read.schema(schema).format(fmt).load(path)


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` in the shared folder and read it back, cutting
    its lineage; used before overwriting a table that ``df`` reads."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path`` before."""
    try:
        spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise
    return True


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write the output of one micro-batch or merge under ``batch_id``. Partitions are
    overwritten dynamically, so replaying the batch replaces its first
    attempt instead of adding to it."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(table)
    )


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All batch outputs of ``table`` (with ``batch_id``), or an empty frame
    when no batch has written yet. The planner knows that frame to be empty, so
    what would only be compared with it is never read."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(table)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.range(1).where("false").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in full.fields])
        raise
