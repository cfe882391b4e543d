"""Helpers to union DataFrames and unpivot single-pass aggregates into rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that emits one row per record. Record values may be columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))
