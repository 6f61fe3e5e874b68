"""revisio: Spark operators for economic time series that are revised after publication.

Every operator takes and returns DataFrames and keeps the work inside Catalyst
(built-in column expressions, joins, aggregates and windows), so that the same
code runs on a laptop and on a cluster.

Sub-packages:

* ``functions`` – column expressions: parsing, calendars, growth formulas, lists, tokens.
* ``operators`` – DataFrame -> DataFrame building blocks (vintages, resampling,
  transforms, catalog joins, tag facets, search, regional, archive, analysis, quality).
* ``sources`` – table loading, landed JSON document parsers, the fetch log, storage.
* ``plans`` – named, parameterised queries built from the operators.
* ``streaming`` – Structured Streaming jobs (update feed, continuous revision ingest).
"""

__version__ = "0.1.0"
