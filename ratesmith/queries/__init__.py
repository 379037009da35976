"""Predefined queries. Each takes ``(spark, data_dir)``, reads the tables in that directory and returns a DataFrame.

Queries that write data use a scratch directory under ``spark.checkpoint.dir``; to keep their output, call the job in
``ratesmith.plans`` or ``ratesmith.streaming`` with your own output directory. The ``*_sql`` modules contain
equivalent DuckDB queries, which the tests use as a reference.
"""
