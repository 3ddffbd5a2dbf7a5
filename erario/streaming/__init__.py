"""Incremental silver and running monthly totals with Structured Streaming."""
