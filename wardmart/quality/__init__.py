"""Data quality checks on incoming and stored rows, covering constraints that Parquet cannot enforce."""
