"""Readers and writers for input tables, uploaded files, CSV, stored tables and databases."""
