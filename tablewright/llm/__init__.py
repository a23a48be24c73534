"""Prepare a text corpus for training language models: filter, deduplicate, mix and tokenize.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. They select
only the columns they need, so other column names cannot conflict. This is the only package that
runs Python on the executors, and nothing else in the library imports it.
"""
