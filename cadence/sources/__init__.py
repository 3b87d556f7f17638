"""Readers of the catalog tables and raw files, and writers of reports."""
