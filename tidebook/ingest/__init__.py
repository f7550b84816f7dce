"""Ingest drop zone files into typed landed tables."""
