"""Sonora: listening analytics and hybrid song recommendation on Apache Spark.

The package is organised by role:

* ``sonora.sources``   typed readers for the listening tables and the catalog sink
* ``sonora.functions`` column expressions (rounding, hash buckets, feature vectors)
* ``sonora.operators`` DataFrame-to-DataFrame building blocks
* ``sonora.plans``     complete jobs of the form ``job(spark, tables_dir) -> DataFrame``
* ``sonora.streaming`` Structured Streaming jobs that keep tables current

Every operator takes and returns DataFrames and leaves physical planning to
Catalyst and adaptive query execution.
"""

__version__ = "0.1.0"
