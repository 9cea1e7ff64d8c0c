"""Retail demand analytics and forecasting on Apache Spark.

``functions`` provides column expressions, ``operators`` and ``models`` transform DataFrames,
``sources`` handles reads and writes, ``plans`` and ``streaming`` compose these into jobs, and ``queries`` runs
them against a directory of standard tables.
"""

__version__ = "0.1.0"
