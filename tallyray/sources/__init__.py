"""Readers for tables, CSV exports, image directories and archives, and writers for job output."""
