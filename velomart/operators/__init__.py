"""Generic operators over DataFrames; each takes column names so it works on any schema."""
