"""Preparing text for language-model training: extraction, filtering, tokens, search."""
