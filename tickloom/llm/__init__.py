"""Corpus preprocessing for language model training: filtering, deduplication, mixing, search and tokenization.

The rest of tickloom does not depend on this package. See ``README.md`` in this directory for usage.
"""
