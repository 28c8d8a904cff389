"""Results do not depend on how rows are partitioned."""

import pytest

from bugscope.plans import language, profiling, quality, state, store

from tests.compare import canon
from tests.conftest import data_root


@pytest.mark.parametrize("query", [
    profiling.status_counts, profiling.count_by_function, profiling.product_vocabulary, quality.late_rows,
    state.bug_current_state, store.ranked_by_count, language.count_by_language,
])
def test_same_result_with_other_partitioning(spark, query):
    folder = f"{data_root()}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = canon(query(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "31")
        many = canon(query(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
