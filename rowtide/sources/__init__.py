"""Readers and writers for source tables, topics, stored results and offsets."""
