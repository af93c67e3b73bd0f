"""Preparation of text corpora for language-model training.

Each module holds one job over a table of documents (or vectors): finding
secrets and personal data, joining near duplicates, counting tokens,
removing repeated lines and passages, scoring toxicity, removing benchmark
text, mixing sources and searching neighbours.  ``jobs`` applies them to a
folder of tables.
"""
