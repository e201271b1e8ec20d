"""Relational operators: incremental maintenance, enrichment, encounter gaps, data checks."""
