"""Referral-program integrity analytics on Apache Spark.

The package is layered, and each layer depends only on those listed above it:

* ``functions``: column expressions for text, numbers, timestamps and time zones.
* ``operators``: domain-independent DataFrame operations that handle data skew.
* ``sources``: the program's tables as Parquet, CSV folders and versioned tables.
* ``plans`` and ``streaming``: the batch and streaming jobs.
"""

__version__ = "0.1.0"
