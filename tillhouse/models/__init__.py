"""Warehouse models: staging views, marts and the dashboard queries built on them."""
