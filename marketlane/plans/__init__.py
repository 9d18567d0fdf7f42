"""Jobs of (spark, tables_dir): each reads landed tables from a folder and
returns a DataFrame over their whole contents."""
