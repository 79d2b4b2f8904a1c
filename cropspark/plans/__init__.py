"""End-to-end jobs.  Each job function takes (spark, root) where root is the
folder holding the input tables, and returns its result as a DataFrame."""
