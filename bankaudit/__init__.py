"""Data quality checks and risk audits for a retail bank's tables, on Apache Spark."""
