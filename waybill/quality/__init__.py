"""Data quality: checks, result history, export profiling and cross-layer reconciliation."""
