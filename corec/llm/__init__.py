"""Preparing text for language-model training: cleaning, deduplication, encoding, sharding."""
