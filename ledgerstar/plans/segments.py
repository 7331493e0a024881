"""Segments of consumers by how recently, how often and how much they buy in shops."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions import parse_date_id
from ledgerstar.operators.ledger import purchases

MEASURES = ["recency_days", "n_purchases", "spend"]


def buyers(tables) -> DataFrame:
    """Each buyer's last purchase day, number of purchases and spend, over purchases with a real date."""
    dated = purchases(tables).withColumn("day", parse_date_id("date_id")).where("day is not null")
    return dated.groupBy(F.col("sender_id").alias("account_id")).agg(
        F.max("day").alias("last_day"), F.count_distinct("tx_id").alias("n_purchases"), F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("spend"))


def scaled(rows: DataFrame) -> DataFrame:
    """Add ``point``: the logarithms of the measures, each with mean 0 and standard deviation 1 (0 where all are equal)."""
    logs = {f"log_{c}": F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in MEASURES}
    logged = rows.withColumns(logs)
    stats = logged.agg(*(f(c) for c in logs for f in (F.avg, F.stddev_pop))).first()
    point = [(F.col(c) - mean) / spread if spread and spread > 1e-9 else F.lit(0.0) for c, mean, spread in zip(logs, stats[::2], stats[1::2], strict=True)]
    return logged.withColumn("point", F.array(*point)).drop(*logs)


def distance(a, b):
    """Squared distance of two points."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x)


def clustered(rows: DataFrame, k: int, spread_left: float, tries: int) -> DataFrame:
    """Add ``cluster`` to every row with a ``point``.

    Equal points are one weighted point. Of up to ``tries`` starts the first is taken that leaves at most ``spread_left`` of
    the squared distances, else the best.
    """
    points = rows.groupBy("point").agg(F.count(F.lit(1)).cast("double").alias("weight")).withColumn("features", array_to_vector("point"))
    whole = points.agg(F.sum(F.col("weight") * distance(F.col("point"), F.array(*[F.lit(0.0)] * len(MEASURES))))).first()[0]
    best = None
    for seed in range(tries):
        model = KMeans(k=k, maxIter=100, tol=1e-6, seed=seed, weightCol="weight", predictionCol="cluster").fit(points)
        if best is None or model.summary.trainingCost < best.summary.trainingCost:
            best = model
        if best.summary.trainingCost <= spread_left * whole:
            break
    return best.transform(rows.withColumn("features", array_to_vector("point"))).drop("features")


def consumer_segments(tables, folder: str, k: int = 5, spread_left: float = 0.35, tries: int = 8) -> DataFrame:
    """Every buyer with one of ``k`` segments, 1 being the one with the highest mean spend.

    Buyers in one segment are alike in all three measures. Where fewer than ``k`` kinds of buyers exist, single buyers fill
    the other segments; fewer than ``k`` buyers have a segment each. The buyers are stored below ``folder``, which must be new.
    """
    spark = tables.spark
    found = buyers(tables)
    found.write.parquet(f"{folder}/buyers")
    rows = spark.read.schema(found.schema).parquet(f"{folder}/buyers")
    latest = rows.agg(F.max("last_day")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "account_id string, segment int, recency_days int, n_purchases bigint, spend double")
    rows = scaled(rows.withColumn("recency_days", F.date_diff(F.lit(latest), "last_day")))
    kinds = rows.select("point").distinct().limit(k).collect()
    if len(kinds) == k:
        placed = clustered(rows, k, spread_left, tries)
    else:
        numbers = F.array_position(F.array(*(F.array(*map(F.lit, row["point"])) for row in kinds)), F.col("point")).cast("int") - 1
        numbered = rows.withColumn("cluster", numbers)
        firsts = numbered.groupBy("point").agg(F.min("account_id").alias("account_id"))
        more = [row["account_id"] for row in numbered.join(firsts, "account_id", "left_anti").select("account_id").orderBy("account_id").limit(k - len(kinds)).collect()]
        alone = F.array_position(F.array(*map(F.lit, more)), F.col("account_id")).cast("int") if more else F.lit(0)
        placed = numbered.withColumn("cluster", F.when(alone > 0, len(kinds) - 1 + alone).otherwise(F.col("cluster")))
    means = placed.groupBy("cluster").agg(F.avg("spend").alias("mean")).orderBy(F.desc("mean"), "cluster").collect()
    order = F.array(*(F.lit(row["cluster"]) for row in means))
    return placed.select("account_id", F.array_position(order, F.col("cluster")).cast("int").alias("segment"), "recency_days", "n_purchases", "spend")
