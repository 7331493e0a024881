"""Reading the star tables straight from the operational relational store.

The ledger is read in parallel slices of a numeric column (``partitionColumn``
between bounds, ``numPartitions`` concurrent queries), so no single
connection streams the whole table; the small dimensions come in one query.
Credentials travel in the connection properties given by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.sources.tables import StarTables


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    fetch_size: int = 10_000) -> DataFrame:
    """One table over JDBC, sliced by ``partition_column`` when bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None) -> tuple[int, int]:
    """Least and greatest value of a column, found by the database; (0, 0) for an empty table."""
    query = f"(SELECT min({column}) AS low, max({column}) AS high FROM {table}) bounds"
    low, high = read_jdbc_table(spark, url, query, properties).first()
    return (0, 0) if low is None else (int(low), int(high))


def jdbc_star_tables(spark: SparkSession, url: str, properties: dict | None = None, ledger_slices: int = 64,
                     tx_id_bounds: tuple[int, int] | None = None, table_names: dict | None = None):
    """StarTables whose tables are read over JDBC.

    The ledger is read in slices of ``tx_id`` between its least and greatest value, unless other bounds are given.
    """
    names = {"ledger": "ledger", "accounts": "accounts", "operations": "operations", "dates": "dates",
             "addresses": "addresses"}
    names.update(table_names or {})
    frames = {name: read_jdbc_table(spark, url, names[name], properties) for name in names if name != "ledger"}
    low, high = tx_id_bounds or column_bounds(spark, url, names["ledger"], "tx_id", properties)
    frames["ledger"] = read_jdbc_table(spark, url, names["ledger"], properties, partition_column="tx_id",
                                       lower_bound=low, upper_bound=high + 1, num_partitions=ledger_slices)
    return StarTables(spark, None, frames)
