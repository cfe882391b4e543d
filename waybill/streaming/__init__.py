"""Structured Streaming jobs that keep stored tables up to date.

None of the jobs uses a watermark, because changes can arrive months late and must still be applied. State therefore
grows with the number of keys and is stored in RocksDB or Parquet, never on the executor heap.
"""
