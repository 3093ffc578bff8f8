"""End-to-end analyses.

Each analysis has a DataFrame-level function that takes ingested tables and
parameters, and a ``run_*`` function ``(spark, root) -> DataFrame`` that reads
the tables under ``root`` and applies the default parameters.
"""
