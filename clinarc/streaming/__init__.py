"""Structured Streaming forms of conversion and of keyed-table maintenance."""
