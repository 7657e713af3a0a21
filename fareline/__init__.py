"""fareline: sales analytics for timestamped ticket sales, built on Spark DataFrames.

The library is a set of lazy, composable DataFrame functions:

* ``fareline.functions`` – column expressions: time parts, composite keys,
  qualified names and strict parsers for text exports.
* ``fareline.operators`` – filters, projections, renames and aggregations by
  key, by inclusive hour band and by tumbling or sliding time period.
* ``fareline.sources`` – Parquet/CSV/JSON/ORC/text files, JDBC databases and
  the legacy text export, read and written from the executors.
* ``fareline.plans`` – the standard sales reports, further analyses and the
  end-to-end report jobs.
* ``fareline.streaming`` – Structured Streaming versions of the period totals
  and reports over arriving sales files.

Every function uses the caller's ``SparkSession``; nothing is collected to the
driver.
"""

__version__ = "0.1.0"
