"""Readers and sinks: CSV exports, the rate feed, catalog tables, keyed tables and scratch space."""
