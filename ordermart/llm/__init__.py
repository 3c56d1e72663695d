"""Preparing text for language-model training: dedup, filtering, labelling, formatting and mixing."""
