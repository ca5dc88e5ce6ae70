"""Fast approximate statistics for use between full runs, based on mergeable sketches built per partition."""
