"""Readers and writers for network text, raw uploads, stored graphs and intermediate tables."""
