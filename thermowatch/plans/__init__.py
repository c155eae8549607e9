"""Queries and end-to-end batch jobs as functions of (spark, tables_dir)."""
