"""Preparing text corpora for training language models.

One module per operator: licence and secret scans, token and quality measures,
toxicity and quality models, near-duplicate and benchmark removal, chat
formatting and source mixing.  Each module also holds the query that applies
its operator to a folder of tables.
"""
