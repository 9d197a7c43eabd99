"""servicerlake: a Spark-native engine for a loan-servicing data warehouse.

The package turns a landing zone of servicer files (decoded into a cell grid),
storage events, API replies and warehouse snapshots into dated tables,
portfolio analytics, data controls and report tables.  Every job is a
DataFrame plan: filters and projections reach the Parquet scan, aggregations
run partially before their shuffle, and small dimension-like inputs are only
broadcast where their size is bounded by the calendar or by a rule table.

Sub-packages:

* ``sources``   - readers for the landing tables, storage listings, API envelopes, HTML rate pages
* ``functions`` - Column helpers: null tokens, header rules, path dates, money, calendar
* ``operators`` - reusable DataFrame operators: de-duplication, grid reshaping, week spines, as-of joins
* ``plans``     - the jobs themselves (ingest, portfolio, controls, reports)
* ``sinks``     - replay-safe writers: append, partition overwrite, write-if-absent, ledgers
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "sinks", "streaming"]
