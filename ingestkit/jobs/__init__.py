"""Table-level jobs: each takes a SparkSession and the folder holding the input
tables, and returns the DataFrame it computes from the whole tables."""
