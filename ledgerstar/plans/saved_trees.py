"""Boosted trees saved as table rows: check that a saved model is whole, make its version current, and predict with it.

Each row holds one tree: its number within the model, the weight of its value, and a list of nodes. A split sends a row to
its left child when the feature is at most the threshold, and a leaf holds the value. Node 0 is the root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.plans import registry as R

REVERTED = "status string, version string, trained_at timestamp, data_start date, data_end date"


def whole_tree(nodes: str = "nodes") -> Column:
    """Whether every node is a leaf with a value or a split with two children in the tree, and node numbers are distinct."""
    numbers = F.transform(nodes, lambda n: n["node"])
    leaf_or_split = F.forall(nodes, lambda n: F.when(n["feature"].isNull(), n["value"].isNotNull()).otherwise(
        n["threshold"].isNotNull() & F.array_contains(numbers, n["left"]) & F.array_contains(numbers, n["right"])))
    known = F.forall(numbers, lambda n: n.isNotNull()) & (F.size(F.array_distinct(numbers)) == F.size(numbers))
    return F.coalesce(known & F.array_contains(numbers, F.lit(0)) & leaf_or_split, F.lit(False))


def loadable_records(model_runs: DataFrame, model_trees: DataFrame) -> DataFrame:
    """Readable run records whose saved model has each of its trees once and whole; trees repeated exactly count once."""
    saved = model_trees.select("model_path", "tree_no", "weight", "nodes").distinct().groupBy("model_path").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("tree_no").alias("n_numbers"), F.min("tree_no").alias("least"),
        F.max("tree_no").alias("greatest"), F.bool_and(whole_tree()).alias("whole"))
    n_trees = F.col("params.n_trees")
    complete = (F.col("n") == n_trees) & (F.col("n_numbers") == n_trees) & (F.col("least") == 0) & (F.col("greatest") == n_trees - 1)
    return R.readable_runs(model_runs).join(saved.where("whole"), "model_path").where(complete).select(model_runs.columns)


class SavedTrees:
    """A model read from table rows. Like other fitted models it adds the column ``prediction``."""

    def __init__(self, trees: DataFrame):
        # A model is a few hundred small trees: one row holds them all.
        self.model = trees.agg(F.collect_list(F.struct("weight", F.map_from_entries(F.transform("nodes", lambda n: F.struct(n["node"], n))).alias("nodes"))).alias("trees"))

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the sum over all trees of weight times the value of the leaf reached; unknown features send a row right."""
        names = [c for c, kind in rows.dtypes if kind in ("int", "bigint", "double")]
        features = F.create_map(*(x for c in names for x in (F.lit(c), F.col(c).cast("double"))))

        def leaf(tree: Column) -> Column:
            def step(node: Column, _: Column) -> Column:
                goes_left = F.coalesce(F.try_element_at("features", node["feature"]) <= node["threshold"], F.lit(False))
                return F.when(node["feature"].isNull(), node).otherwise(F.element_at(tree["nodes"], F.when(goes_left, node["left"]).otherwise(node["right"])))

            # No path is longer than half the nodes.
            return F.aggregate(F.sequence(F.lit(0), F.floor(F.size(tree["nodes"]) / 2).cast("int")), F.element_at(tree["nodes"], F.lit(0)), step)

        total = F.aggregate("trees", F.lit(0.0), lambda sum_, tree: sum_ + tree["weight"] * leaf(tree)["value"])
        joined = rows.withColumn("features", features).crossJoin(F.broadcast(self.model))
        return joined.withColumn("prediction", total).drop("features", "trees")

    def feature_weights(self, names: list[str]) -> list[float]:
        """Each feature's share of all splits."""
        used = self.model.select(F.explode("trees").alias("t")).select(F.explode(F.map_values("t.nodes")).alias("n")).groupBy("n.feature").count()
        counts = {row["feature"]: row["count"] for row in used.where("feature is not null").collect()}
        return [counts.get(name, 0) / max(sum(counts.values()), 1) for name in names]


def revert_to_saved_version(spark: SparkSession, registry_dir: str, model_runs: DataFrame, model_trees: DataFrame,
                            version: str | None = None) -> DataFrame:
    """Make an earlier version current again, if it is listed and its saved model is whole.

    Without ``version`` it is the greatest one that loads, other than the newest listed. The trees are copied into the
    registry first, so later forecasts depend on nothing else. Returns one row: status ``ok`` with the version's record,
    or status ``error`` and nulls, and then the current version stays.
    """
    listed = R.list_model_versions(model_runs)
    records = loadable_records(model_runs, model_trees)
    wanted = F.col("version") == version if version is not None else F.col("version") < listed.agg(F.max("version")).first()[0]
    record = records.where(wanted).orderBy(F.desc("version"), F.desc("trained_at"), F.desc("n_rows")).first()
    if record is None:
        return spark.createDataFrame([("error", None, None, None, None)], REVERTED)
    folder = R.model_path(registry_dir, f"{record['version']}-{uuid.uuid4().hex[:8]}")
    model_trees.where(F.col("model_path") == record["model_path"]).select("tree_no", "weight", "nodes").distinct().coalesce(1).write.parquet(folder + R.TREES)
    R.append_record(spark, registry_dir, record.asDict(recursive=True) | {"model_path": folder, "status": "ok"})
    R.set_current(spark, registry_dir, record["version"])
    return listed.where(F.col("version") == record["version"]).select(F.lit("ok").alias("status"), "version", "trained_at", "data_start", "data_end")


REVERT_MODEL_VERSION_SQL = """
WITH listed AS (
  SELECT version, max((trained_at, data_start, data_end, n_rows)) AS r FROM model_runs
  WHERE status = 'ok' AND version IS NOT NULL AND trained_at IS NOT NULL AND data_start IS NOT NULL AND data_end IS NOT NULL AND params IS NOT NULL
  GROUP BY version
), n AS (SELECT model_path, tree_no, weight, unnest(nodes, max_depth := 2) FROM (SELECT DISTINCT * FROM model_trees)
), tree AS (
  SELECT model_path, tree_no, weight, count(*) AS n_nodes, list(node) AS ids, bool_or(node = 0) AS rooted,
         count(DISTINCT node) = count(*) AS distinct_nodes,
         bool_and(CASE WHEN feature IS NULL THEN value IS NOT NULL ELSE threshold IS NOT NULL AND "left" IS NOT NULL AND "right" IS NOT NULL END) AS complete,
         list("left") FILTER (feature IS NOT NULL) || list("right") FILTER (feature IS NOT NULL) AS children
  FROM n GROUP BY ALL
), model AS (
  SELECT model_path, count(*) AS n_trees, count(DISTINCT tree_no) AS n_numbers, min(tree_no) AS least, max(tree_no) AS greatest,
         bool_and(coalesce(rooted AND distinct_nodes AND complete AND (children IS NULL OR list_has_all(ids, children)), false)) AS whole
  FROM tree GROUP BY model_path
)
SELECT CASE WHEN version IS NULL THEN 'error' ELSE 'ok' END AS status, version, r[1] AS trained_at, r[2] AS data_start, r[3] AS data_end
FROM (SELECT 1) LEFT JOIN (
  SELECT * FROM listed WHERE version < (SELECT max(version) FROM listed) AND version IN (
    SELECT run.version FROM model_runs run JOIN model m USING (model_path)
    WHERE run.status = 'ok' AND run.trained_at IS NOT NULL AND run.data_start IS NOT NULL AND run.data_end IS NOT NULL
      AND m.whole AND m.n_trees = run.params.n_trees AND m.n_numbers = m.n_trees AND m.least = 0 AND m.greatest = m.n_trees - 1)
  ORDER BY version DESC LIMIT 1) ON true
"""
