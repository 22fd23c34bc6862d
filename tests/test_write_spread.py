"""A partitioned write whose rows share one partition value uses several tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from newsmetrics.plans.tables import cluster_for_write


def test_one_large_partition_value_is_split(spark, tmp_path):
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        rows = spark.range(0, 400_000, 1, 8).select(F.lit("batch").alias("batch_id"), F.xxhash64("id").alias("value"))
        cluster_for_write(rows, ["batch_id"]).write.partitionBy("batch_id").parquet(f"{tmp_path}/table")
        assert len(list(tmp_path.glob("table/batch_id=batch/part-*"))) > 1
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
