"""Preparation of text for language-model training: cleaning, deduplication,
decontamination, packing, token files and chat formatting.

Every operator takes and returns DataFrames. Rows are identified by an integer
``doc_id``; a null text counts as an empty one, and columns an operator does
not need are ignored, whatever their names.
"""
