"""Declarative data quality checks and the suite that runs them.

A suite scans its table once per distinct grouping key, or just once if no check needs a key. Rows are pre-aggregated
by key before any shuffle or join, so skewed keys add no extra cost.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.dedupe import find_duplicate_rows
from waybill.operators.joins import lookup
from waybill.operators.stacking import explode_records, union_all

# The quality dimensions under which results are reported.
COMPLETENESS = "Completeness"
UNIQUENESS = "Uniqueness"
VALIDITY = "Validity"
CONSISTENCY = "Consistency"
INTEGRITY = "Integrity"


@dataclass(frozen=True, eq=False)
class Check(ABC):
    """A data quality rule for a table's rows. ``keys`` are the columns to group by before counting failures."""

    name: str
    dimension: str
    keys: tuple[str, ...] = field(default=(), kw_only=True)
    check_id: int = field(default=0, kw_only=True)

    def numbered(
        self, check_id: int, name: str | None = None, dimension: str | None = None
    ) -> "Check":
        """Return a copy with the id, and optionally the name and dimension, to record in the check history."""
        return replace(
            self,
            check_id=check_id,
            name=name or self.name,
            dimension=dimension or self.dimension,
        )

    @abstractmethod
    def suspects(self) -> Column:
        """Return an aggregate that counts a group's candidate failures. :meth:`acquit` may reset the count to zero."""

    def acquit(self, groups: DataFrame, count_column: str) -> DataFrame:
        """Set the candidate failure count in ``count_column`` to zero for groups that pass the check."""
        return groups

    @abstractmethod
    def failing_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail the check."""


@dataclass(frozen=True, eq=False)
class Condition(Check):
    """Row-level check: rows fail where the predicate is true. A null predicate passes."""

    fails: Column

    def suspects(self) -> Column:
        return F.count_if(self.fails)

    def failing_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(self.fails)


@dataclass(frozen=True, eq=False)
class Unique(Check):
    """Uniqueness check: all but one row per key fail. Null keys are treated as equal."""

    def suspects(self) -> Column:
        return F.count("*") - 1

    def failing_rows(self, df: DataFrame) -> DataFrame:
        return find_duplicate_rows(df, self.keys)


@dataclass(frozen=True, eq=False)
class Reference(Check):
    """Referential integrity check: rows fail if their key is missing from the target table. Null keys always fail."""

    target: DataFrame

    def suspects(self) -> Column:
        return F.count("*")

    def acquit(self, groups: DataFrame, count_column: str) -> DataFrame:
        joined = groups.join(
            self._known_keys().withColumn("_known", F.lit(True)),
            list(self.keys),
            "left",
        )
        return joined.withColumn(
            count_column, F.when(F.col("_known"), 0).otherwise(F.col(count_column))
        ).drop("_known")

    def failing_rows(self, df: DataFrame) -> DataFrame:
        return lookup(df, self._known_keys(), self.keys[0], "left_anti")

    def _known_keys(self) -> DataFrame:
        return self.target.select(*self.keys).distinct()


def not_null(column: str) -> Check:
    """Build a check that fails null values. Empty strings pass."""
    return Condition(f"not_null:{column}", COMPLETENESS, F.isnull(column))


def unique(*columns: str) -> Check:
    """Build a check that fails duplicate keys. A key that occurs three times counts as two failures."""
    return Unique(f"unique:{'+'.join(columns)}", UNIQUENESS, keys=columns)


def in_range(
    column: str, minimum: float | None = None, maximum: float | None = None
) -> Check:
    """Build a check that fails values outside the inclusive bounds. Nulls pass, and either bound may be omitted."""
    value = F.col(column)
    return Condition(
        f"range:{column}[{minimum},{maximum}]",
        VALIDITY,
        (value < minimum) | (value > maximum),
    )


def not_before(earlier: str, later: str) -> Check:
    """Build a check that fails rows where column ``later`` is strictly before column ``earlier``. Nulls pass."""
    return Condition(
        f"order:{earlier}<={later}", CONSISTENCY, F.col(later) < F.col(earlier)
    )


def references(column: str, target: DataFrame) -> Check:
    """Build a foreign key check against the column of the same name in ``target``."""
    return Reference(f"reference:{column}", INTEGRITY, target, keys=(column,))


@dataclass(frozen=True, eq=False)
class Suite:
    """A table, the name under which its results are reported, and the checks to run on it."""

    table_name: str
    rows: DataFrame
    checks: Sequence[Check]

    def __post_init__(self) -> None:
        if not self.checks:
            raise ValueError(f"the suite for {self.table_name} has no checks")

    def results(self) -> DataFrame:
        """Return one row per check, with failed and total row counts. An empty table passes every check."""
        checks_by_keys = defaultdict(list)
        default_keys = next((check.keys for check in self.checks if check.keys), ())
        for check in self.checks:
            checks_by_keys[check.keys or default_keys].append(check)
        counts = union_all(
            self._count_failures(keys, checks)
            for keys, checks in checks_by_keys.items()
        )
        return counts.withColumn("passed", F.col("failed_rows") == 0)

    def failures(self) -> DataFrame:
        """Return one row per failure, with the check metadata and the full failing record in a ``row`` struct."""
        row = F.struct(*self.rows.columns).alias("row")
        failure_dfs = [
            check.failing_rows(self.rows).select(self._label(check).alias("check"), row)
            for check in self.checks
            if not isinstance(check, Condition)
        ]
        labels = [
            F.when(check.fails, self._label(check))
            for check in self.checks
            if isinstance(check, Condition)
        ]
        if labels:
            failure_dfs.append(
                self.rows.select(
                    F.explode(F.array_compact(F.array(*labels))).alias("check"), row
                )
            )
        return union_all(failure_dfs).select("check.*", "row")

    def _count_failures(
        self, keys: Sequence[str], checks: Sequence[Check]
    ) -> DataFrame:
        by_column = {f"_suspects_{index}": check for index, check in enumerate(checks)}
        groups = self.rows.groupBy(*keys).agg(
            F.count("*").alias("_rows"),
            *[check.suspects().alias(column) for column, check in by_column.items()],
        )
        for column, check in by_column.items():
            groups = check.acquit(groups, column)
        totals = groups.agg(
            *[
                F.zeroifnull(F.sum(column)).alias(column)
                for column in ("_rows", *by_column)
            ]
        )
        return totals.select(
            explode_records(
                {
                    **self._identity(check),
                    "failed_rows": F.col(column),
                    "total_rows": F.col("_rows"),
                }
                for column, check in by_column.items()
            )
        )

    def _identity(self, check: Check) -> dict[str, object]:
        return {
            "check_id": check.check_id,
            "table_name": self.table_name,
            "check_name": check.name,
            "dimension": check.dimension,
        }

    def _label(self, check: Check) -> Column:
        return F.struct(
            *[F.lit(value).alias(name) for name, value in self._identity(check).items()]
        )


def run_suites(suites: Sequence[Suite]) -> DataFrame:
    """Union the results of several suites into one lazily evaluated DataFrame."""
    return union_all(suite.results() for suite in suites)
