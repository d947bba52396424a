"""Readers and writers for exports, stored tables, documents, delimited text and databases."""
