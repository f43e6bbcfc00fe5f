"""Versioned Parquet tables with atomic commits, a commit history and catalog registration."""
