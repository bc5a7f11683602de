"""Table-level operators. Each takes and returns DataFrames and leaves the
physical plan to Catalyst and adaptive query execution."""
