"""Readers and writers for tables, text files and the CSV feed."""
