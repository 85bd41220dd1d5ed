"""Readers and writers: stored tables, raw batch bodies, the raw archive."""
