"""Readers of AE tables and delivered CSV files."""
