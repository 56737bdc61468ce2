"""Readers and writers for archive tables, raw files, datasets, reports and packages."""
