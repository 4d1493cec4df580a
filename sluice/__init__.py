"""sluice: streaming ETL and change-data analytics on Spark.

Jobs live in :mod:`sluice.plans` (batch) and :mod:`sluice.streaming`
(Structured Streaming); reusable operators in :mod:`sluice.operators`.
"""
