"""Predefined queries over a data directory that contains the standard tables as ``<table>.parquet``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. It either applies operators to the tables or
runs a job with its defaults in a new work directory under ``spark.checkpoint.dir``. Queries expressible in SQL
have a ``.sql`` file of the same name in their package, and the tests compare the two results.
"""
