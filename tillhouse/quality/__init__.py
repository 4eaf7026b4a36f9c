"""Warehouse data quality: the email gate, data tests, constraint audits and reconciliation."""
