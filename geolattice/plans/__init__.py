"""Jobs over a data folder of landing tables: each takes (spark, data_dir) and returns a DataFrame."""
