"""meterflow: Spark-native analytics over metered taxi trip records.

The package turns raw monthly trip files into a clean trip table and answers
monthly, hourly and daily questions about tips, pickup zones, payment types and
destinations.  Everything is expressed with the DataFrame and SQL APIs so that
Catalyst prunes columns, pushes filters into the Parquet scan and plans the
shuffles; no query pulls data through the driver.

Layout:

* ``functions``  column expressions (time buckets, labels, number formatting)
* ``operators``  reusable DataFrame -> DataFrame building blocks
* ``sources``    scans, the ingest job and the report sinks
* ``plans``      the reports and analyses, one function per query
* ``streaming``  Structured Streaming versions of the ingest and reports
"""

__all__ = ["schema"]
