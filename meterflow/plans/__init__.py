"""Reports and analyses, one function per query.

Each query function takes ``(spark, tables_dir)``: a folder holding
``trip_records.parquet``, ``zones.parquet`` and ``payment_types.parquet``.  The
DataFrame-level functions beside them take the input frames, so they also run
on a stored clean table or a stream.

Results are aggregated, so they hold at most one row per period and key (zone,
payment code, rank) whatever the number of trips; the sorted ones are sorted
in one partition (``repartition(1).sortWithinPartitions``, see
``operators.ranking.sort_report``).  Trip-level outputs are left unsorted.
"""
