"""Batch jobs that read their inputs, report invalid data and write results to new paths."""
