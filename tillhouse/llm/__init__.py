"""Text preprocessing for LLM training: cleaning, scoring, deduplication, tokenisation, packing and sharding.

Operators take a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise, they return
one row per input row. Other columns pass through, but any with the same name as an output column is overwritten.
"""
