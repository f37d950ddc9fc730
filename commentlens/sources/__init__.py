"""Readers and writers for the raw inputs: CSV corpora, API pages, request payloads."""
