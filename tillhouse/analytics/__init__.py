"""Analytical reports beyond the marts. Unless noted otherwise, inputs are the source tables, which have unique keys."""
