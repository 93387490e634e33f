"""velomart: explore, clean, model and report on a bicycle seller's sales data with Spark.

The library is a set of plain functions over Spark DataFrames:

* ``velomart.sources``   -- load raw extracts under declared schemas, parse reseller CSV feeds, JDBC range reads
* ``velomart.functions`` -- reusable column expressions (fiscal calendar, text hygiene, measures)
* ``velomart.operators`` -- generic operators that take column names as arguments (profiles, rules,
  cleaning, dimensions, rankings, time series, sinks)
* ``velomart.plans``     -- the concrete jobs over the sales tables, one function per report or dataset
* ``velomart.streaming`` -- Structured Streaming jobs that keep current-state tables up to date
"""

__version__ = "0.1.0"
