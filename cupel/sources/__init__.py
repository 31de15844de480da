"""Readers and writers for input files, databases and the tables that jobs publish."""
