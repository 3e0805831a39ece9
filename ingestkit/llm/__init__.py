"""Preparation of text corpora: quality, duplicates, contamination, tokens, pages, languages and licences."""
