"""End-to-end report jobs: each takes (spark, root) and returns a DataFrame."""
