"""Predefined queries over a dataset folder; each takes ``(spark, data_dir)`` and returns a DataFrame.

They apply the operators, models and jobs to the tables in ``tillbook.sources.dataset``, using the preset
parameters in ``selections``. Queries that write output use a new folder under ``spark.checkpoint.dir``. Where a
result can be expressed in SQL, ``sql/`` holds the DuckDB equivalent, and the tests compare the two.
"""
