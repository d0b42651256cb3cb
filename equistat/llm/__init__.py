"""Preparing text corpora for language-model training.

Near-duplicate groups, web archives, token files, quality and toxicity scores,
repeated passages, packing, source mixing, vector search and personal data.
Nothing else in the library depends on this package.
"""
