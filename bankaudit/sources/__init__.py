"""Table sources and sinks: Parquet directories, CSV, databases and the daily batch store."""
