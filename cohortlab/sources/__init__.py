"""Readers and writers for matrices, catalogues, selections, training files, readings, reports and stored tables."""
