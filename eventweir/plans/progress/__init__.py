"""Consumer progress reports on offsets, batches and lag."""
