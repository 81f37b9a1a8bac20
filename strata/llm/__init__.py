"""Operators for building language-model training corpora out of document tables."""
