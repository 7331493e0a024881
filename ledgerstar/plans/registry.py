"""Versioned registry of revenue models.

Layout below a registry folder:

* ``models/<version>/`` - the saved MLlib ``PipelineModel`` of a version, or
  its ``trees`` as table rows;
* ``runs/``             - one metadata record per training run (the
  ``model_runs`` schema), appended as a new file per run;
* ``current/``          - pointer records ``(version, set_at)``, appended; the
  latest pointer names the current version.

Nothing is rewritten in place: a version becomes current only after its model
and record are saved, and reverting appends a pointer to an earlier version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstar.plans.store import path_exists
from ledgerstar.schema import MODEL_RUNS

#: Where a version's folder holds its trees as table rows.
TREES = "/trees"

POINTER = T.StructType([T.StructField("version", T.StringType()), T.StructField("set_at", T.TimestampType())])


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # a registry without records yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def run_records(spark: SparkSession, registry_dir: str) -> DataFrame:
    return _read_or_empty(spark, f"{registry_dir}/runs", MODEL_RUNS)


def model_path(registry_dir: str, version: str) -> str:
    return f"{registry_dir}/models/{version}"


def readable_runs(model_runs: DataFrame) -> DataFrame:
    """Records that describe a usable training run."""
    needed = ["version", "trained_at", "data_start", "data_end", "params"]
    cond = F.col("status") == "ok"
    for c in needed:
        cond = cond & F.col(c).isNotNull()
    return model_runs.filter(cond)


def list_model_versions(model_runs: DataFrame) -> DataFrame:
    """Readable model versions with training time and data range, newest first."""
    picked = readable_runs(model_runs).groupBy("version").agg(
        F.max(F.struct("trained_at", "data_start", "data_end", "n_rows")).alias("r"))
    return picked.select("version", "r.trained_at", "r.data_start", "r.data_end", "r.n_rows").orderBy(F.desc("version"))


LIST_MODEL_VERSIONS_SQL = """
WITH r AS (
  SELECT version, max((trained_at, data_start, data_end, n_rows)) AS r FROM model_runs
  WHERE status = 'ok' AND version IS NOT NULL AND trained_at IS NOT NULL AND data_start IS NOT NULL
    AND data_end IS NOT NULL AND params IS NOT NULL
  GROUP BY version
)
SELECT version, r[1] AS trained_at, r[2] AS data_start, r[3] AS data_end, r[4] AS n_rows FROM r
ORDER BY version DESC
"""


def append_record(spark: SparkSession, registry_dir: str, record: dict) -> None:
    row = {f.name: record.get(f.name) for f in MODEL_RUNS.fields}
    spark.createDataFrame([row], MODEL_RUNS).coalesce(1).write.mode("append").parquet(f"{registry_dir}/runs")


def set_current(spark: SparkSession, registry_dir: str, version: str) -> None:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(version, now)], POINTER).coalesce(1).write.mode("append").parquet(
        f"{registry_dir}/current")


def current_version(spark: SparkSession, registry_dir: str) -> str | None:
    """The version named by the latest pointer, or None."""
    pointers = _read_or_empty(spark, f"{registry_dir}/current", POINTER)
    latest = pointers.agg(F.max_by("version", F.struct("set_at", "version")).alias("v")).first()
    return latest["v"] if latest is not None else None


def version_record(spark: SparkSession, registry_dir: str, version: str):
    """The readable record of a version (a Row), or None."""
    rows = readable_runs(run_records(spark, registry_dir)).filter(F.col("version") == version)
    return rows.orderBy(F.desc("trained_at")).first()


def load_model(spark: SparkSession, registry_dir: str, version: str):
    """(record, model) of a version; raises when it cannot be loaded."""
    from ledgerstar.plans.saved_trees import SavedTrees  # that module reads the registry too

    record = version_record(spark, registry_dir, version)
    if record is None:
        raise LookupError(f"model version {version} has no readable record")
    path = record["model_path"]
    if path_exists(spark, path + TREES):
        return record, SavedTrees(spark.read.parquet(path + TREES))
    return record, PipelineModel.load(path)


def revert_model_version(spark: SparkSession, registry_dir: str, version: str) -> DataFrame:
    """Make ``version`` current again after checking that its record exists and its model loads."""
    status, message = "current", "model loaded; pointer moved"
    try:
        load_model(spark, registry_dir, version)
        set_current(spark, registry_dir, version)
    except Exception as err:
        status, message = "refused", f"{type(err).__name__}: {err}"
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    schema = "version string, status string, message string, checked_at timestamp"
    return spark.createDataFrame([(version, status, message, now)], schema)
