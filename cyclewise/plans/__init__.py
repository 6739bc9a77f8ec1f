"""Jobs of (spark, tables_dir): read the stored tables, run operators, store results."""
