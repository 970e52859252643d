"""Streaming versions of the reports and of ingestion."""
