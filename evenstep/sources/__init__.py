"""Readers and writers for input tables, sensor file directories, persisted tables and result files."""
