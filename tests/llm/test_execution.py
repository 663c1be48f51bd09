"""Tests for workspace cleanup and hot key distribution in salted joins."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from pannier.llm.execution import workspace
from pannier.runtime import join_salted, row_count


def test_workspace_deletes_tables_on_failure(spark):
    with pytest.raises(InterruptedError), workspace(spark) as ws:
        table = ws.store(spark.range(5), top=F.max("id"))
        files = [Path(urlparse(uri).path) for uri in table.frame.inputFiles()]
        assert (table.rows, table.size, table.metrics) == (5, 40, {"top": 4})
        assert files and all(file.exists() for file in files)
        raise InterruptedError
    assert not any(file.exists() for file in files)


def test_salted_join_spreads_hot_key_across_partitions(spark, shuffled_joins):
    skewed_df = spark.range(900).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with workspace(spark) as ws:
            counts = ws.store(
                skewed_df.groupBy("key").agg(row_count()).where("key != 1")
            )
            joined_df = join_salted(skewed_df, counts, "key", "id", "left")
            actual = joined_df.withColumn("task", spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    expected = {row_id: 300 if row_id % 3 == 0 else 1 for row_id in range(900)} | {
        1: None
    }
    assert sorted((row.id, row.n_rows) for row in actual) == sorted(expected.items())
    assert len({row.task for row in actual if row.key == -1}) > 1
