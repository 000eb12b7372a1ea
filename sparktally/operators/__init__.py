"""The analytics, one module per domain; each function maps DataFrames to a DataFrame."""
