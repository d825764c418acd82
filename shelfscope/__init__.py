"""Shelf analytics for brands sold on online marketplaces, built on Spark.

A client (a brand owner) tracks its own and its rivals' products on sales
channels; a crawler records one row per product (SKU) and day.  The library
turns those daily facts into period-over-period brand reports: market share,
share of voice, rival rankings, growth waterfalls, impression-weighted listing
scores, sub-category breakdowns and per-product scorecards, for one report
order or for a whole table of them in one Spark job.

Layout:

* ``sources``   - declared input schemas and validated table loading
* ``functions`` - column expressions: exact percentages, weighted means
* ``operators`` - DataFrame -> DataFrame report operators, all keyed by request
* ``plans``     - the named queries, the nested JSON report and the batch writer
* ``streaming`` - report orders arriving as files, answered per micro-batch
* ``storage``   - storing shared frames once (reliable checkpoint or persist)
* ``session``   - recommended session settings for report jobs
"""

__version__ = "0.1.0"
