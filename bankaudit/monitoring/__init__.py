"""Data monitoring: column profiling, ingestion health and drift detection."""
