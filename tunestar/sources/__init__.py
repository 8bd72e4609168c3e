"""Sources: typed Parquet tables and raw JSON logs and catalog files."""
