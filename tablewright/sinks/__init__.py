"""Sinks that publish tables and views to Spark's catalog without losing data on failure.

The sinks assume one writer per relation at a time.
"""
