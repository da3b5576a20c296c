"""Jobs over the survey tables: each takes (spark, source_dir) and returns a DataFrame."""
