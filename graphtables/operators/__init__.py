"""Graph operators. Each takes and returns a `Graph` or DataFrames."""
