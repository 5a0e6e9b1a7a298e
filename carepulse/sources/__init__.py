"""Readers and writers: stored tables, landed feed pages and snapshots."""
