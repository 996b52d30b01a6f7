"""Readers and writers: store tables, catalog files, reports and table appends."""
