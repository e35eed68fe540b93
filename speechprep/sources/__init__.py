"""Readers and writers for tables, CSV files, cache directories and object stores."""
