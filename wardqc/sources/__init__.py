"""Readers for table files and writers for report folders."""
