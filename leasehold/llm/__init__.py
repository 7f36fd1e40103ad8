"""Preparation of text corpora for language-model training: scoring, cleaning,
de-duplication, decontamination, mixing and sharding of document tables."""
