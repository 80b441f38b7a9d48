"""Readers and writers for the file formats and tables of a study."""
