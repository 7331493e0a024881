"""The query catalogue, the revenue forecast, the model registry and the
dashboard jobs. Every query is a lazy DataFrame plan over ``StarTables``."""
