"""Snapshot scans with declared schemas, feed loaders and report files."""
