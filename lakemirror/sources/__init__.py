"""Readers for catalog exports, storage listings, and external table files."""
