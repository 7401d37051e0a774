"""End-to-end jobs over a data folder: each takes (spark, folder) and returns a DataFrame."""
