"""Spark column expressions used by the reports."""
