"""Output sinks: Parquet tables, ingest payloads and a remote context store."""
