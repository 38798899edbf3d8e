"""Readers and writers for input tables, incoming files, databases and the warehouse."""
