"""Readers and writers for typed tables, tab-separated dumps and published snapshots."""
