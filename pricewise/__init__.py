"""Retail price analytics on Spark.

The package loads supermarket price observations, profiles and cleans them,
keeps a star schema of stores, products, dates and prices up to date through
keyed upserts, and answers questions about price levels, trends, volatility
and inflation.  Every step is a DataFrame transformation, so the same code
runs on a laptop and on a cluster.

Layout:

* ``functions``  - column expressions (name stripping, id formatting, dates).
* ``sources``    - readers and writers: the input tables, CSV feeds, the
  versioned table store and JDBC transfer.
* ``operators``  - DataFrame -> DataFrame building blocks (staging, cleaning,
  ranking, dimensions, facts, analytics, generation).
* ``plans``      - end-to-end pipelines that write the warehouse.
* ``streaming``  - incremental maintenance of the warehouse from a stream.
* ``jobs``       - one function per published query, taking
  ``(spark, data_dir)`` and returning a DataFrame.
"""

__version__ = "0.1.0"
