"""Named jobs over the input tables, each a function of (spark, base_dir)."""
