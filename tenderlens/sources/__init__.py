"""Readers and writers for raw exports, snapshots and published tables."""
