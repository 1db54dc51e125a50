"""Jobs of (spark, tables_dir): read the landing tables, run operators, write results."""
