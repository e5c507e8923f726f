"""Sources and sinks: raw Parquet tables, CSV exports and landed CSV lines."""
