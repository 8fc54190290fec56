"""Predefined queries over a study folder. Each takes ``(spark, folder)`` and returns a DataFrame.

Queries that run a job write to the session's shared folder, where the output persists until the application ends.
Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL where possible; the tests compare the results.
"""
