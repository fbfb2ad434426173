"""Readers and writers for input tables, topics, raw files, stored tables and external indexes."""
