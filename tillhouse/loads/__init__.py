"""Raw layer ingestion: full refreshes, incremental loads, backfills, file imports and customer registration."""
