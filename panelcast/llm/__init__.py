"""Prepare text corpora for training language models: scan, score, deduplicate, mix, shard and tokenize.

Operators take DataFrames with ``doc_id`` and ``text`` columns and never truncate the input text. Unless
documented otherwise, they treat null text as empty, produce one result per input row (including rows with
duplicate or null ids), ignore extra columns, and return empty output for empty input.
"""
