"""Preparation of text corpora for language-model training: filters, near and exact copies, mixing, packing."""
