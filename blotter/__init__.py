"""Bronze, silver and gold pipelines for monthly street-incident files, built on plain PySpark."""
