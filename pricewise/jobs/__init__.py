"""Published queries: one function per query, taking ``(spark, data_dir)``.

``data_dir`` is a folder with the input tables as ``<name>.parquet``
(``price_obs``, ``supermarkets``, ``product_catalog``, ``feed_lines``,
``demo_tally``).  Each function returns a DataFrame; jobs that maintain
tables write them under a fresh folder of the session's checkpoint root and
return what they read back.

Where a query's result can be stated in plain SQL, the module holds that SQL
next to the function as a ``*_SQL`` constant (DuckDB dialect, input tables
registered as views under their names); the test suite compares the two.
"""
