"""Named jobs. Each takes a SparkSession and the folder holding the raw
tables, and returns a DataFrame; jobs that store tables write below the
session's shared folder and return what they stored, read back."""
