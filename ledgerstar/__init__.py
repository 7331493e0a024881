"""ledgerstar: Spark analytics for a local-currency payment ledger.

The ledger of transfers is a fact table; accounts, operations, addresses and
dates are its dimensions. The package offers

* ``sources``   - typed readers (Parquet, ';' text extracts, fallback), the
  star-table load job and the account-extract merge;
* ``functions`` - column expressions shared by all queries (kind folding,
  date and time validation, coordinates, age bands, flow classes);
* ``operators`` - ledger deduplication, dimension lookups, the enriched
  ledger, data-quality checks and approximate aggregates;
* ``plans``     - the query catalogue, the revenue forecast and the model
  registry, and the dashboard jobs that store whole result sets;
* ``streaming`` - Structured Streaming ingestion with incremental results.

Every query is a lazy DataFrame plan; nothing is collected on the driver
except bounded vocabularies (category lists of the revenue model).
"""

__all__ = ["schema", "session"]
