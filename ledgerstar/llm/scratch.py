"""Intermediate tables in the shared folder, so that later stages neither recompute nor lose them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.session import workspace

_made: list[str] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and return it read back: this cuts its lineage, and a lost
    executor costs only a new read."""
    spark = df.sparkSession
    folder = f"{workspace(spark)}/corpus-{uuid.uuid4().hex}/{name}"
    df.write.parquet(folder)
    _made.append(folder)
    return spark.read.schema(df.schema).parquet(folder)


def release(spark: SparkSession) -> None:
    """Remove the intermediate tables that this process has stored. Call it once all results have been written."""
    while _made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_made.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
