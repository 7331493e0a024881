"""Ledger source with a fallback: the primary Parquet table, or the text
extract when the primary cannot be read; every row tagged with its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.schema import LEDGER
from ledgerstar.sources.extract import read_ledger_extract

PRIMARY, FALLBACK = "primary", "fallback"


def _readable_primary(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(LEDGER).parquet(path)
    df.count()  # reads no column, but opens the footer of every file, on the executors
    return df


def read_ledger_with_source(spark: SparkSession, primary_path: str, extract_path: str | None) -> tuple[DataFrame, str]:
    """(ledger rows, source name). Raises when neither source can be read."""
    try:
        return _readable_primary(spark, primary_path), PRIMARY
    except Exception as primary_error:
        if extract_path is None:
            raise
        try:
            df = read_ledger_extract(spark, extract_path)
            df.limit(1).collect()
            return df, FALLBACK
        except Exception as fallback_error:
            raise RuntimeError(f"no ledger source readable: primary ({primary_error.__class__.__name__}), "
                               f"extract ({fallback_error.__class__.__name__})") from fallback_error


def load_with_fallback(spark: SparkSession, primary_path: str, extract_path: str | None) -> DataFrame:
    """Ledger rows from the first readable source, with a ``source`` column."""
    df, source = read_ledger_with_source(spark, primary_path, extract_path)
    return df.withColumn("source", F.lit(source))
