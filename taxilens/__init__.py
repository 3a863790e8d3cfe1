"""taxilens: taxi trip analytics as composable PySpark DataFrame operators.

The package reads trip records (coordinate-located 2015 trips, zone-located
2024 trips and the zone lookup), cleans and types them, and answers
questions about them with Spark's own expressions, joins, aggregates,
windows and Structured Streaming.

Layout:

* ``functions``  column expressions (text parsing, time, geometry, money)
* ``sources``    readers, writers and the CSV to Parquet conversion
* ``operators``  reusable DataFrame operators (filters, lookups, aggregates)
* ``plans``      one DataFrame function per question, built from operators
* ``streaming``  the incremental versions of several questions
* ``jobs``       runnable entry points taking ``(spark, data_dir)``
"""

__version__ = "0.2.0"
