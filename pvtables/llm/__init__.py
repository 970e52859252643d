"""Preparing document collections for language-model training on Spark.

Each module holds one operator that takes and returns DataFrames, and
:mod:`pvtables.llm.jobs` applies them to a folder of tables.
"""
