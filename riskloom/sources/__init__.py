"""Readers and writers for tables, CSV files, topics, the store and the model registry."""
