"""Named jobs. Each takes a SparkSession and the folder holding the input
tables (``{folder}/{table}.parquet``) and returns a DataFrame. Jobs that
store tables write them under the session's shared checkpoint folder
unless an output path is given."""
