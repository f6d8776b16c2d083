"""Corpus preparation: filters, detectors, near-duplicate search and sequence packing for text corpora."""
