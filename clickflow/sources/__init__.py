"""Reading and writing event stores, landed CSV files and report tables."""
