"""Load jobs and step transforms over the posting tables, each a function of (spark, tables_dir)."""
