"""Corpus preparation for language-model training: filters, deduplication, scans and tokenisation."""
