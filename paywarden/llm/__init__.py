"""Text preprocessing for LLM training: filters, classifiers, deduplication, archives and sequence packing.

This package is optional. It uses the library's shared helpers, and nothing else in the library imports it.
"""
