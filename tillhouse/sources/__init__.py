"""Data sources and sinks: Parquet directories, relational databases and warehouse tables."""
