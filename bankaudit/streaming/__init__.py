"""Structured Streaming jobs for loads, checks and audits, each incrementally maintaining a result table."""
