"""End-to-end jobs over a folder of tables, each a function of (spark, root)."""
