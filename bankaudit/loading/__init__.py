"""Load feeds and extracts into stored tables. Every load is idempotent and safe to restart."""
