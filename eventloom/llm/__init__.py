"""Preparing text corpora for training language models: filters, scans, de-duplication, packing."""
