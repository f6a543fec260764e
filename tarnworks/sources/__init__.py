"""Readers and writers for data outside the lake: files, uploads, documents and databases."""
