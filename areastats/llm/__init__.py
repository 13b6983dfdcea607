"""Preparing text for language-model training: tokens, deduplication, filtering, packing, mixing and sharding."""
