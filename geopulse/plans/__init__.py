"""Named end-to-end jobs, each a function of (spark, folder) returning a DataFrame."""
