"""Next month's fee-revenue forecast.

Pipeline: ``training_set`` (fee revenue per day, operation and payer kind of
a year) -> boosted regression trees (MLlib ``GBTRegressor``) -> a grid of
every day of the target month for every known (operation, kind) pair with
last year's same-month statistics as features -> raw predictions clipped at
zero -> calibration of each pair to last year's same-month total, so the
model only shapes the days -> daily totals, summary, breakdowns and a report
beside last year's month.

All sizes here are bounded by the calendar and the vocabulary (days x
operations x kinds), not by the ledger; the ledger is only aggregated.
The category lists (operation names, folded kinds) are the only values
brought to the driver: a sorted vocabulary, stored with each model version.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.plans import registry as R
from ledgerstar.plans.saved_trees import SavedTrees
from ledgerstar.plans.revenue import (
    calendar_features, day_summary, forecast_months, month_bounds, revenue_by_day, revenue_day_summary, revenue_stats,
    training_set, with_features,
)

FEATURES = ["month", "weekday", "day", "weekend", "week_of_month", "op_code", "kind_code", "n_ops", "avg_amount"]
# Hyperparameters of the revenue model: 100 trees, learning rate 0.1, depth 6, seed 42.
MODEL_PARAMS = {"n_trees": 100, "learning_rate": 0.1, "max_depth": 6, "seed": 42}
TRAIN_START, TRAIN_END = "2024-01-01", "2024-12-31"
DEFAULT_AS_OF = "2025-11-15"


def category_code(col: str, categories: list[str]) -> F.Column:
    """0-based position in a sorted category list, -1 when unknown."""
    return (F.array_position(F.array(*[F.lit(c) for c in categories]), F.col(col)).cast("int") - 1)


def revenue_categories(tables, start: str = TRAIN_START, end: str = TRAIN_END) -> dict:
    """Size, date range and sorted category lists of the fee revenue rows in a range."""
    return known_categories(revenue_by_day(tables, start, end))


def known_categories(by_day: DataFrame) -> dict:
    row = by_day.agg(
        F.coalesce(F.sum("n_ops"), F.lit(0)).alias("n_rows"), F.min("full_date").alias("data_start"),
        F.max("full_date").alias("data_end"),
        F.array_sort(F.collect_set("op_name")).alias("op_categories"),
        F.array_sort(F.collect_set("kind")).alias("kind_categories")).first()
    return row.asDict()


def coded_training_set(tables, op_categories, kind_categories, start=TRAIN_START, end=TRAIN_END) -> DataFrame:
    """Training rows with category codes; days whose amounts are all null carry no label and are left out."""
    return coded(training_set(tables, start, end), op_categories, kind_categories)


def coded(rows: DataFrame, op_categories, kind_categories) -> DataFrame:
    rows = rows.filter(F.col("label").isNotNull() & F.col("avg_amount").isNotNull())
    return rows.withColumn("op_code", category_code("op_name", op_categories)).withColumn(
        "kind_code", category_code("kind", kind_categories))


def revenue_pipeline(params: dict = MODEL_PARAMS) -> Pipeline:
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=params["n_trees"],
                       stepSize=params["learning_rate"], maxDepth=params["max_depth"], seed=params["seed"])
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), gbt])


def train_revenue_model(tables, start: str = TRAIN_START, end: str = TRAIN_END, params: dict = MODEL_PARAMS):
    """Fit the revenue model; returns (model, categories and range, seconds spent). Without labelled rows the model is None."""
    # Training reads its rows many times over. They are a few thousand however large the ledger, so they are kept as one part.
    by_day = revenue_by_day(tables, start, end).coalesce(1).persist()
    meta = known_categories(by_day)
    data = coded(with_features(by_day), meta["op_categories"], meta["kind_categories"])
    began = time.monotonic()
    model = None if data.isEmpty() else revenue_pipeline(params).fit(data)
    by_day.unpersist()
    return model, meta, time.monotonic() - began


def fitted_training_set(tables, start: str = TRAIN_START, end: str = TRAIN_END) -> DataFrame:
    """Training rows with the label and the freshly fitted model's in-sample prediction."""
    model, meta, _ = train_revenue_model(tables, start, end)
    data = coded_training_set(tables, meta["op_categories"], meta["kind_categories"], start, end)
    return model.transform(data).select("full_date", "op_name", "kind", "label",
                                        F.col("prediction").alias("fitted"))


def holdout_scores(tables, train_start: str, train_end: str, test_start: str, test_end: str,
                   params: dict = MODEL_PARAMS) -> DataFrame:
    """Fit on one date range, score on a later one: root mean squared error of the
    model against predicting the training mean label, with both row counts."""
    model, meta, _ = train_revenue_model(tables, train_start, train_end, params)
    train = coded_training_set(tables, meta["op_categories"], meta["kind_categories"], train_start, train_end)
    test = coded_training_set(tables, meta["op_categories"], meta["kind_categories"], test_start, test_end)
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("m")).first()
    scored = model.transform(test)
    err = F.col("prediction") - F.col("label")
    base = F.lit(stats["m"]) - F.col("label")
    return scored.agg(
        F.lit(stats["n"]).alias("n_train"), F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("rmse_model"), F.sqrt(F.avg(base * base)).alias("rmse_mean"))


RETRAIN_COLUMNS = ["version", "trained_at", "n_rows", "data_start", "data_end", "op_categories", "kind_categories",
                   "n_trees", "learning_rate", "max_depth", "duration_s"]


def retrain_revenue_model(tables, registry_dir: str, start: str = TRAIN_START, end: str = TRAIN_END,
                          params: dict = MODEL_PARAMS) -> DataFrame:
    """Train on a year of fee revenue, save a new version, make it current; one metadata row."""
    spark = tables.spark
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    version = started.strftime("%Y%m%d_%H%M%S")
    while R.version_record(spark, registry_dir, version) is not None:
        time.sleep(1.0)
        started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        version = started.strftime("%Y%m%d_%H%M%S")
    model, meta, seconds = train_revenue_model(tables, start, end, params)
    path = R.model_path(registry_dir, version)
    model.write().save(path)
    record = dict(meta, version=version, trained_at=started, duration_s=float(max(seconds, 0.0)),
                  params=dict(params), status="ok", message="trained", model_path=path)
    R.append_record(spark, registry_dir, record)
    R.set_current(spark, registry_dir, version)
    out = dict(record, n_trees=params["n_trees"], learning_rate=params["learning_rate"],
               max_depth=params["max_depth"])
    schema = ("version string, trained_at timestamp, n_rows bigint, data_start date, data_end date, "
              "op_categories array<string>, kind_categories array<string>, n_trees int, learning_rate double, "
              "max_depth int, duration_s double")
    return spark.createDataFrame([tuple(out[c] for c in RETRAIN_COLUMNS)], schema)


def feature_importance(tables, registry_dir: str) -> DataFrame:
    """Importance of each feature in the current model version (sums to 1)."""
    record, model = current_model(tables, registry_dir)
    weights = model.feature_weights(FEATURES) if isinstance(model, SavedTrees) else model.stages[-1].featureImportances.toArray()
    rows = [(record["version"], name, float(w)) for name, w in zip(FEATURES, weights)]
    return tables.spark.createDataFrame(rows, "version string, feature string, importance double")


def current_model(tables, registry_dir: str):
    """(record, model) of the current version, training and registering one when none is current."""
    spark = tables.spark
    version = R.current_version(spark, registry_dir)
    if version is None:
        version = retrain_revenue_model(tables, registry_dir).first()["version"]
    return R.load_model(spark, registry_dir, version)


def build_grid(tables, op_categories, kind_categories, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every day of the target month x operation x kind, with history features."""
    target, _ = forecast_months(as_of)
    first, last = month_bounds(target)
    n_days = (last - first).days + 1
    spark = tables.spark
    base = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("forecast_date"))
    base = base.select("forecast_date", F.posexplode(F.array(*[F.lit(c) for c in op_categories])).alias(
        "op_code", "op_name"))
    base = base.select("*", F.posexplode(F.array(*[F.lit(c) for c in kind_categories])).alias("kind_code", "kind"))
    stats = revenue_stats(tables, as_of).select("op_name", "kind", "n_ops", "mean_amount")
    grid = base.join(F.broadcast(stats), ["op_name", "kind"], "left")
    return grid.select(
        "forecast_date", "op_name", "kind", *calendar_features(F.col("forecast_date")),
        F.col("op_code").cast("int").alias("op_code"), F.col("kind_code").cast("int").alias("kind_code"),
        F.coalesce(F.col("n_ops") / F.lit(float(n_days)), F.lit(0.0)).alias("n_ops_per_day"),
        F.coalesce(F.col("mean_amount"), F.lit(0.0)).alias("avg_amount"))


def forecast_grid(tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The prediction grid over the categories of the default training range."""
    meta = revenue_categories(tables)
    return build_grid(tables, meta["op_categories"] or [], meta["kind_categories"] or [], as_of)


def predict_raw(model: PipelineModel, grid: DataFrame) -> DataFrame:
    """The model's prediction for every grid row, clipped at zero."""
    features = grid.withColumn("n_ops", F.col("n_ops_per_day"))
    scored = model.transform(features)
    return scored.select("forecast_date", "op_name", "kind",
                         F.greatest(F.col("prediction"), F.lit(0.0)).alias("raw"))


def calibrate(raw: DataFrame, stats: DataFrame) -> DataFrame:
    """Scale each (operation, kind) so its month sums to last year's total; keep positive days.

    Pairs without history keep their raw values; a pair with history whose
    raw values are all zero gets zeros (and so no rows).
    """
    pair = Window.partitionBy("op_name", "kind")
    joined = raw.join(F.broadcast(stats.select("op_name", "kind", F.coalesce("total", F.lit(0.0)).alias("total"))), ["op_name", "kind"], "left")
    pair_sum = F.sum("raw").over(pair)
    amount = (F.when(F.col("total").isNull(), F.col("raw"))
              .when(pair_sum > 0, F.col("raw") * F.col("total") / pair_sum)
              .otherwise(F.lit(0.0)))
    out = joined.select("forecast_date", "op_name", "kind", amount.alias("amount"))
    return out.filter(F.col("amount") > 0)


def daily_totals(calibrated: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Calibrated forecast per day; every day of the month at 0 when nothing is positive."""
    target, _ = forecast_months(as_of)
    first, last = month_bounds(target)
    sums = calibrated.groupBy("forecast_date").agg(F.sum("amount").alias("s"))
    days = calibrated.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("forecast_date"))
    whole = days.join(sums, "forecast_date", "left")
    flagged = whole.withColumn("any_rows", F.count("s").over(Window.partitionBy()) > 0)  # at most 31 rows
    return flagged.filter(F.col("s").isNotNull() | ~F.col("any_rows")).select(
        "forecast_date", F.coalesce(F.col("s"), F.lit(0.0)).alias("amount"))


def summary(daily: DataFrame, as_of: str = DEFAULT_AS_OF, fail_on_zero: bool | None = None) -> DataFrame:
    """Period, total, mean over forecast days, best and worst day of the daily forecast."""
    target, _ = forecast_months(as_of)
    first, last = month_bounds(target)
    body = day_summary(daily.withColumnRenamed("forecast_date", "full_date"), None, fail_on_zero=fail_on_zero)
    return body.select(F.lit(first).alias("period_start"), F.lit(last).alias("period_end"), "*")


def breakdown(calibrated: DataFrame, key: str) -> DataFrame:
    """Forecast total, mean daily amount and rows per operation or per kind."""
    return calibrated.groupBy(key).agg(
        F.round(F.sum("amount"), 2).alias("total"), F.round(F.avg("amount"), 2).alias("mean"),
        F.count(F.lit(1)).alias("n"))


def report(tables, daily: DataFrame, as_of: str = DEFAULT_AS_OF, source: str = "primary") -> DataFrame:
    """Last year's same month beside the forecast month; fails on a zero or missing total."""
    target, history = forecast_months(as_of)
    h_first, h_last = month_bounds(history)
    hist = revenue_day_summary(tables, history, fail_on_zero=True).select(
        F.lit("history").alias("section"), F.lit(h_first).alias("period_start"), F.lit(h_last).alias("period_end"),
        "total", F.col("mean_per_day").alias("mean_daily"), "best_day", "best_amount", "worst_day", "worst_amount")
    fc = summary(daily, as_of, fail_on_zero=True).select(F.lit("forecast").alias("section"), "*")
    return hist.unionByName(fc).withColumn("source", F.lit(source))


class ForecastRun:
    """One forecast: the current model, its grid, raw and calibrated predictions.

    All results derive from one calibrated frame, so they agree with each other.
    """

    def __init__(self, tables, registry_dir: str, as_of: str = DEFAULT_AS_OF, source: str = "primary"):
        self.tables = tables
        self.as_of = as_of
        self.source = source
        self.record, self.model = current_model(tables, registry_dir)
        codes = [list(self.record[c] or []) for c in ("op_categories", "kind_categories")]
        self.grid = build_grid(tables, *codes, as_of)
        if isinstance(self.model, SavedTrees):
            # A saved model may know other categories than today's; those it doesn't know have the code -1.
            self.grid = forecast_grid(tables, as_of).withColumns(
                {"op_code": category_code("op_name", codes[0]), "kind_code": category_code("kind", codes[1])})
        self.raw = predict_raw(self.model, self.grid)
        self.stats = revenue_stats(tables, as_of)
        self.calibrated = calibrate(self.raw, self.stats)

    def use_calibrated(self, stored: DataFrame) -> "ForecastRun":
        """Derive every further result from a stored copy of the calibrated forecast."""
        self.calibrated = stored
        return self

    def daily(self) -> DataFrame:
        return daily_totals(self.calibrated, self.as_of)

    def summary(self) -> DataFrame:
        return summary(self.daily(), self.as_of)

    def by_operation(self) -> DataFrame:
        return breakdown(self.calibrated, "op_name")

    def by_kind(self) -> DataFrame:
        return breakdown(self.calibrated, "kind")

    def report(self) -> DataFrame:
        return report(self.tables, self.daily(), self.as_of, self.source)
