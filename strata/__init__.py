"""strata: layered, incremental data pipelines on Spark.

Two families of jobs are built from the same operators:

* racing loads: dated CSV and JSON deliveries are conformed into processed
  tables (snapshots and keyed upserts) and then into presentation tables
  (denormalized results, season standings, re-scored results);
* sales change feeds: append-only tables are streamed through data-quality
  rules into staged tables, kept current (type 1) or historized (type 2) per
  key, and served as region and category totals.

Everything is expressed with the DataFrame, Spark SQL and Structured Streaming
APIs over Parquet tables; Spark does all parsing, planning and execution.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
