"""Readers: declared-schema table scans and the HTML table extractor."""
