"""Domain-agnostic operators for joins, ordering and upserts on skewed data."""
