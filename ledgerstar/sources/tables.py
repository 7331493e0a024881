"""Typed Parquet readers for the star tables.

Each table is read with its declared schema (no inference) and only when a
query touches it, so a query over accounts never lists the ledger's files.
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.schema import TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass
class StarTables:
    """Lazily read star tables; any table may be replaced by another DataFrame.

    ``enriched`` is set by dashboard runs to a stored, deduplicated enriched
    ledger which all member queries then share instead of rebuilding it.
    ``unique_ledger`` declares that the ledger holds each transfer once (for
    instance the table a ledger stream ingests), so queries skip the
    deduplication shuffle.
    """

    spark: SparkSession
    tables_dir: str | None = None
    overrides: dict = field(default_factory=dict)
    enriched: DataFrame | None = None
    unique_ledger: bool = False

    def table(self, name: str) -> DataFrame:
        if name not in self.overrides:
            if self.tables_dir is None:
                raise KeyError(f"table {name} was not given")
            self.overrides[name] = read_table(self.spark, self.tables_dir, name)
        return self.overrides[name]

    @property
    def ledger(self) -> DataFrame:
        return self.table("ledger")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def account_extracts(self) -> DataFrame:
        return self.table("account_extracts")

    @property
    def operations(self) -> DataFrame:
        return self.table("operations")

    @property
    def dates(self) -> DataFrame:
        return self.table("dates")

    @property
    def addresses(self) -> DataFrame:
        return self.table("addresses")

    @property
    def model_runs(self) -> DataFrame:
        return self.table("model_runs")

    def register_views(self, names=("ledger", "accounts", "operations", "dates", "addresses")) -> list[str]:
        """Register tables as temporary views so ad-hoc SQL (``spark.sql``) can query them."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)
        return list(names)

    def with_tables(self, **frames: DataFrame) -> "StarTables":
        """A copy with some tables replaced (e.g. the ledger from another source)."""
        merged = dict(self.overrides)
        merged.update(frames)
        unique = self.unique_ledger and "ledger" not in frames
        return StarTables(self.spark, self.tables_dir, merged, self.enriched, unique)


def star_tables(spark: SparkSession, tables_dir: str) -> StarTables:
    return StarTables(spark, tables_dir)
