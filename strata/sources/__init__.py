"""Readers for tables, change feeds and catalog metadata."""
