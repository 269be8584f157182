"""Preparing text collections for language-model training, as Spark jobs.

Each module holds one operator with its own interface; ``jobs`` runs them over
the tables of a folder. Operators take DataFrames with a ``doc_id`` and a
``text`` column (any further columns are ignored or carried), treat a null text
as empty and return an empty DataFrame of the same schema for empty input.
"""
