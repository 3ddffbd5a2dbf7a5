"""Readers and writers: given tables, CSV lines, bronze days and lake tables."""
