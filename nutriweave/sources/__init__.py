"""Data sources and sinks: landing directories, CSV files, workbooks, tables and databases."""
