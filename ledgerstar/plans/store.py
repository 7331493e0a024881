"""Stored result sets that are replaced as a whole.

A job writes every result of a run into a fresh run folder and then appends
one commit record naming the run. Readers follow the latest commit, so they
never see a mix of two runs; an interrupted run leaves no commit and the next
run starts over in a new folder. Run folders are never rewritten in place.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("results", T.MapType(T.StringType(), T.LongType())),
])


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    files, target = _file_system(spark, path)
    return files.exists(target)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder. Only for folders that the caller has written itself."""
    files, target = _file_system(spark, path)
    files.delete(target, True)


class ResultStore:
    """Run folders plus an append-only commit log below ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def new_run(self) -> str:
        return utc_now().strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]

    def run_folder(self, run_id: str) -> str:
        return f"{self.base}/runs/{run_id}"

    def result_folder(self, run_id: str, name: str) -> str:
        return f"{self.run_folder(run_id)}/{name}"

    def write(self, run_id: str, name: str, df: DataFrame, partition_by: list[str] | None = None,
              rebalance: bool = True) -> int:
        """Write one result into the (new) run folder; returns its row count.

        Partitioned results are first dealt by their partition columns, so each
        folder gets few files; adaptive execution splits the large ones. With
        few partitions that isn't worth a shuffle of all rows: ``rebalance=False``.
        """
        path = self.result_folder(run_id, name)
        if partition_by:
            (df.hint("rebalance", *partition_by) if rebalance else df).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        else:
            df.write.mode("errorifexists").parquet(path)
        return self.written(run_id, name, df).count()

    def written(self, run_id: str, name: str, df: DataFrame) -> DataFrame:
        """The stored copy of ``df``. Its schema is given, as a partitioned result without rows leaves no file."""
        return self.spark.read.schema(df.schema).parquet(self.result_folder(run_id, name))

    def write_json(self, run_id: str, name: str) -> str:
        """A JSON-lines copy of one stored result, for web front ends; returns its folder."""
        path = self.result_folder(run_id, f"{name}.json")
        self.spark.read.parquet(self.result_folder(run_id, name)).write.mode("errorifexists").json(path)
        return path

    def commit(self, run_id: str, results: dict[str, int]) -> None:
        record = [(run_id, utc_now(), {k: int(v) for k, v in results.items()})]
        self.spark.createDataFrame(record, COMMIT).coalesce(1).write.mode("append").parquet(f"{self.base}/_commits")

    def latest(self):
        """The latest commit record (Row) or None."""
        try:
            log = self.spark.read.schema(COMMIT).parquet(f"{self.base}/_commits")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        return log.orderBy(F.desc("committed_at"), F.desc("run_id")).first()

    def read(self, name: str) -> DataFrame:
        """A result of the latest committed run."""
        latest = self.latest()
        if latest is None:
            raise LookupError(f"no committed results below {self.base}")
        return self.spark.read.parquet(self.result_folder(latest["run_id"], name))

    def fresh(self, max_age_s: float) -> bool:
        latest = self.latest()
        return latest is not None and (utc_now() - latest["committed_at"]).total_seconds() < max_age_s

    def summary(self) -> DataFrame:
        """(result, n_rows) of the latest committed run."""
        latest = self.latest()
        rows = sorted((latest["results"] or {}).items()) if latest is not None else []
        return self.spark.createDataFrame(rows, "result string, n_rows bigint")
