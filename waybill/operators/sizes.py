"""Table size estimates for choosing between equivalent query plans."""

from pyspark.sql import DataFrame


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``. For a file scan it uses the listing and runs no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
