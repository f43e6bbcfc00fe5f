"""Street-incident pipelines: cleansing, the silver and gold tables, and the two end-to-end jobs."""
