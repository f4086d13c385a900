"""Named jobs. Each takes (spark, root) and reads the tables stored under root."""
