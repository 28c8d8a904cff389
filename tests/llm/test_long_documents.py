from pyspark.sql import functions as F

from bugscope.llm.mixing import plan_mix, with_shards


def test_sources_with_a_few_very_long_documents_meet_their_targets(spark):
    # Each source has 3,400 documents of 300 to 700 words and four of 200,000.
    rows = spark.range(12 * 3404).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.floor(F.col("id") / 3404)).alias("source"))
    size = F.when(F.col("doc_id") % 3404 < 4, 200_000).otherwise(300 + F.pmod(F.xxhash64("doc_id"), F.lit(401))).cast("long")
    sized = rows.withColumn("size", size)
    weights = spark.createDataFrame([(f"s{i}", 1.0 + i / 7) for i in range(12)], "source string, weight double")
    mix = with_shards(sized, plan_mix(sized, weights))
    found = mix.groupBy("source").agg(F.sum(F.col("size") * F.size("shards")).alias("taken"), F.first("target").alias("target")).collect()
    assert len(found) == 12
    assert [(r.source, r.taken, r.target) for r in found if abs(r.taken - r.target) > 700] == []
