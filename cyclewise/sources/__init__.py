"""Readers and normalisers: usage files, station snapshots, raw lines, stored tables."""
