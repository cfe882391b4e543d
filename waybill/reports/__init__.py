"""Reports on the fact tables. Each takes DataFrames, so it works on both stored gold tables and derived ones."""
