"""End-to-end pipelines: ingestion, then the quality gate, then the risk audit."""
