"""Readers and writers for stored tables, input text files, scratch storage and outputs."""
