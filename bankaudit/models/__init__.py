"""Models that detect what fixed rules miss. Results are deterministic regardless of row order or partitioning."""
