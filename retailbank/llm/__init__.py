"""Preparation of text corpora for language-model training.

Operators over a table of documents (``doc_id``, ``text`` and any further
columns): line de-duplication, toxicity and quality scores, benchmark
decontamination, near-duplicate groups, URL decisions, exact vector search,
sequence packing, secret scans and repeated-passage removal.
"""
