"""Jobs over the indicator tables. Each job takes (spark, tables_dir) and returns a DataFrame."""
