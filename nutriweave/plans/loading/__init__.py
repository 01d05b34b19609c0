"""Ingest source files into tables, and export tables to files and databases."""
