"""Corpus operators for preparing training text: filtering, deduplication, mixing, packing."""
