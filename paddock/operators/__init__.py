"""Generic table operations: stored tables, keyed upserts and merges, ranks."""
