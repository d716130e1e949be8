"""Readers and writers: stored tables, the quote topic, and message sinks."""
