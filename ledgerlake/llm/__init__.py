"""Preparation of text corpora for language-model training.

Quality rules, near-duplicate grouping, removal of repeated passages, benchmark
decontamination, language identification, URL reputation, main-text extraction,
subword encoding and a compressed token store.  Each module holds one operator
that takes and returns DataFrames; ``jobs`` applies them to whole tables.
"""
