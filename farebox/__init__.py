"""farebox: customer purchase analytics for bus-ticket sales on Spark.

Raw purchases go through three layers:

* bronze - typed raw rows, CSV uploads validated and appended exactly once;
* silver - decoded, cleaned, calendar-enriched purchases split by time into
  train, validation and test;
* gold - one row of recency, frequency, value, behaviour and loyalty features
  per training customer, plus statistics, segments and repurchase models.

Every step is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters to the Parquet scan
and keeps the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
