"""Data quality checks for data the pipelines would silently pad, corrupt, drop or double-count."""
