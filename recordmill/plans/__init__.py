"""The named jobs.  Each is a function of ``(spark, tables_dir)`` that reads
the Parquet tables of that folder and returns a DataFrame; jobs that write
(exports, keyed tables, streams) keep their output under the session's
checkpoint folder and return what they wrote, read back.

Where a job's result can be stated in SQL, the module holds that SQL as a
constant named after the job, for DuckDB over the same tables."""
