"""Operators for preparing text corpora: deduplication, screening, scoring, archiving and tokenising."""
