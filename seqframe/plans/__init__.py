"""Jobs over the input tables: each function takes (spark, data_dir) and
returns the result DataFrame; the heavier ones also write their tables."""
