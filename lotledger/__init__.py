"""Lot-based inventory and production costing on Spark.

Stock is never stored: lots (receipts at one unit cost) minus draws (withdrawals from one
named lot) give stock on hand, valued at each lot's own cost.  The package builds that
valuation and its reports, listings and integrity audits as DataFrame jobs, and admits,
validates and applies change requests (creates, edits, postings, cascading deletes, audit)
in batch or from a stream.

Layout:
  sources/    reading tables under declared schemas, parsing change documents, writing
              and publishing table versions, exports
  functions/  column expressions: codes, labels, exact money, dates, JSON rendering
  operators/  DataFrame operators: filters, stock, nesting, validation, change steps
  plans/      whole jobs of (spark, location, ...) returning DataFrames
  streaming/  the change jobs as Structured Streaming queries
"""

__all__ = ["schema"]
