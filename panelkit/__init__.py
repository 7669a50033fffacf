"""panelkit: panel-data analytics on Spark DataFrames.

A panel is a table of entities (economies), indicators and periods (years).
The library loads and cleans wide indicator tables, reshapes them into yearly
series, measures and fills gaps, derives one indicator from others, compares a
focal economy with income groups, and keeps the cell table current as revisions
arrive, in batch or as a stream.

Every operator is a lazy DataFrame transformation built from Spark's own
functions; nothing collects rows to the driver.

Subpackages:

- ``sources``: table loaders with declared schemas, and the CSV reader.
- ``functions``: Column-to-Column helpers (row-wise gap filling, labels, formats).
- ``operators``: DataFrame-to-DataFrame building blocks (reshape, joins,
  aggregates, windows, distributions, exact quantiles, statistics).
- ``plans``: the analyses composed from the operators.
- ``streaming``: Structured Streaming jobs over the revision feed.
- ``queries``: one ``(spark, data_dir)`` function per analysis.
"""

__version__ = "0.1.0"
