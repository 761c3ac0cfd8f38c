"""Readers and writers. All scans use explicit schemas, and all paths are passed as arguments."""
