"""Operators for preparing text and embedding corpora for language-model training."""
