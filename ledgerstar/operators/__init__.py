"""Relational building blocks over the ledger: deduplication, dimension
lookups, the enriched ledger, data-quality checks and approximate aggregates."""
