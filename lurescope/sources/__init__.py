"""Readers and writers for tables, landed files, word lists, models and job output."""
