"""Table sources and sinks: Parquet scans, run-labelled appends, work folders."""
