"""Corpus preparation for language model training: filtering, deduplication, mixing and output.

A documents table has an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, an
operator adds its output columns and returns every input row exactly once, including duplicates and
rows with a null id. Output columns overwrite input columns of the same name; all others pass
through. Empty input produces empty output. Task memory is proportional to the longest single text.
"""
