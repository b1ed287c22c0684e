"""Preparation of text corpora for language-model training: filtering, de-duplication, scanning, formatting and packing."""
