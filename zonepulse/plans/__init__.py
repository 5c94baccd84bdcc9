"""Jobs over a folder of landed tables: each takes (spark, data_dir)."""
