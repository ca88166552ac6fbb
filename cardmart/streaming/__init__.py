"""Structured Streaming jobs: export files and transaction rows processed as
they arrive, with progress and state kept in checkpoint folders so that a
restarted job neither skips nor repeats input."""
