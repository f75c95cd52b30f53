"""Readers and writers for input tables, stored logs, order files and the schema registry."""
