"""recordmill: PySpark jobs that ingest, clean and maintain company records.

The library reads CSV drops, spreadsheet workbooks and JSON message topics,
normalizes the company record with native Spark column expressions, and keeps
the results as snapshots, keyed tables (replace or patch upserts), append-only
histories or outgoing messages.  The same DataFrame transforms serve batch
jobs and Structured Streaming micro-batches.

Layout:
  functions/  Column -> Column cleaners, parsers and decoders
  operators/  DataFrame -> DataFrame transforms (casts, upserts, profiles)
  sources/    readers for CSV drops, workbooks and topics
  sinks/      writers for keyed tables, snapshots, histories, CSV and topics
  streaming/  micro-batch jobs, triggers and checkpoints
  plans/      the named jobs, each a function of (spark, tables_dir)
"""

__version__ = "0.1.0"
