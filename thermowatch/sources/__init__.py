"""Landed tables and the parsers for their documents and requests."""
