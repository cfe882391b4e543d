"""Batch jobs: the stages of the daily run, and the incremental loads. Stages share data only through stored tables."""
