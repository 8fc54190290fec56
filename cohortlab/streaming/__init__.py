"""Structured Streaming jobs that update a store incrementally. Results are independent of micro-batch boundaries."""
