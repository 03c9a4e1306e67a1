"""Report plans: each function maps canonical report DataFrames to a result DataFrame."""
