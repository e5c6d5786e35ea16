"""Readers and writers: stored catalog tables, landed responses, snapshots."""
