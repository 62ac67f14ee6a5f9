"""Predefined pipelines over a data directory, each a function `(spark, data_dir)` that returns a DataFrame.

A plan only connects tables to jobs and reports. Plans that write take a new output directory as `out`,
by default under the shared scratch directory, and return the result read back from it. Each `*_sql` module
reimplements the matching plan module in DuckDB SQL, as an independent reference for the tests.
"""
