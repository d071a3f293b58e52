"""Readers and parsers for the raw inputs, HTML extraction and file sinks."""
