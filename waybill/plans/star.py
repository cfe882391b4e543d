"""A star schema for dashboards: four dimensions, and copies of both fact tables with surrogate keys added.

Every fact row matches exactly one member per dimension: ids missing from the master data become inferred members, and
each dimension has a member for null ids. Surrogate keys are hashes of the natural keys, so they are stable across
builds and can be added to the facts without a shuffle. The low bits hold a sequence number to resolve hash collisions.
"""

from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions import money
from waybill.functions.periods import start_of_month, start_of_week
from waybill.operators.joins import lookup
from waybill.operators.stacking import union_all
from waybill.operators.timeseries import calendar_spine
from waybill.session import map_concurrently
from waybill.settings import UNKNOWN
from waybill.sources.scratch import cached
from waybill.sources.warehouse import Warehouse

FACTS = {
    "star_fact_orders": "gold_fact_orders",
    "star_fact_order_items": "gold_fact_order_items",
}

# Surrogate key bits reserved for resolving hash collisions. Ten billion ids produce about 700 colliding pairs.
COLLISION_BITS = 8
MAX_BROADCAST_COLLISIONS = 100_000


class Dimension(NamedTuple):
    """A dimension's natural key, surrogate key and label columns, and its master data table."""

    id: str
    key: str
    label: str
    master: str | None = None


DIMENSIONS = {
    "dim_customer": Dimension(
        "customer_id", "customer_key", "state", "silver_customers"
    ),
    "dim_seller": Dimension("seller_id", "seller_key", "state", "silver_sellers"),
    "dim_product": Dimension(
        "product_id", "product_key", "category", "silver_products"
    ),
    "dim_date": Dimension("purchase_date", "date_key", "week_start"),
}
_DIMENSIONS_WITH_MASTER = {
    table: dimension for table, dimension in DIMENSIONS.items() if dimension.master
}


def build_star(warehouse: Warehouse) -> list[str]:
    """Rebuild the dimension and fact tables from the stored silver and gold tables, and return their names."""
    facts = {table: warehouse.read(gold_table) for table, gold_table in FACTS.items()}
    _replace_dimensions(warehouse, facts)
    for table, dimension in _DIMENSIONS_WITH_MASTER.items():
        collision_keys = _get_collision_keys(warehouse.read(table), dimension)
        for name, df in facts.items():
            facts[name] = (
                _with_surrogate_key(df, collision_keys, dimension)
                if dimension.id in df.columns
                else df
            )
    warehouse.replace_all(
        {name: df.withColumn("date_key", _date_key()) for name, df in facts.items()}
    )
    return [*DIMENSIONS, *FACTS]


def compute_member_totals(warehouse: Warehouse) -> DataFrame:
    """Return item count and revenue per dimension member. Each dimension's totals reconcile with the item fact."""

    def aggregate_dimension(table: str, dimension: Dimension) -> DataFrame:
        items_by_key = warehouse.read("star_fact_order_items").groupBy(dimension.key)
        sales = items_by_key.agg(
            F.count("*").alias("items"), F.sum("price_eur").alias("revenue")
        )
        members = warehouse.read(table).join(sales, dimension.key, "left")
        return members.select(
            F.lit(table).alias("table_name"),
            F.col(dimension.id).cast("string").alias("member_id"),
            F.col(dimension.key).alias("member_key"),
            F.coalesce(F.col(dimension.label).cast("string"), F.lit(UNKNOWN)).alias(
                "label"
            ),
            "is_inferred",
            F.zeroifnull("items").alias("order_items"),
            money.zero_if_null("revenue").alias("revenue_eur"),
        )

    return union_all(aggregate_dimension(*entry) for entry in DIMENSIONS.items())


def _replace_dimensions(warehouse: Warehouse, facts: dict[str, DataFrame]) -> None:
    """Overwrite the four dimensions. Full rows are shuffled once, by id; collision detection shuffles only hashes."""
    with ExitStack() as stack:
        members, collisions = {}, {}
        for table, d in _DIMENSIONS_WITH_MASTER.items():
            members[table] = stack.enter_context(
                cached(
                    _build_members(warehouse.read(d.master), list(facts.values()), d)
                )
            )
            collisions[table] = stack.enter_context(
                cached(_find_hash_collisions(members[table], d))
            )
        keyed = map_concurrently(
            warehouse.spark,
            lambda t: _assign_surrogate_keys(
                members[t], collisions[t], _DIMENSIONS_WITH_MASTER[t]
            ),
            members,
        )
        warehouse.replace_all(
            dict(zip(members, keyed))
            | {"dim_date": _build_date_dimension(facts["star_fact_orders"])}
        )


def _build_members(
    master: DataFrame, facts: list[DataFrame], dimension: Dimension
) -> DataFrame:
    """Return one row per natural key, with the minimum non-null value of each attribute."""
    members = master.filter(F.isnotnull(dimension.id)).withColumn(
        "is_listed", F.lit(True)
    )
    null_member = master.sparkSession.range(1).select(
        F.lit(None).cast("string").alias(dimension.id)
    )
    for ids in (
        null_member,
        *[fact.select(dimension.id) for fact in facts if dimension.id in fact.columns],
    ):
        members = members.unionByName(ids, allowMissingColumns=True)
    attributes = [
        F.min(column).alias(column) for column in master.drop(dimension.id).columns
    ]
    is_inferred = (F.isnotnull(dimension.id) & (F.count("is_listed") == 0)).alias(
        "is_inferred"
    )
    return members.groupBy(dimension.id).agg(*attributes, is_inferred)


def _find_hash_collisions(members: DataFrame, dimension: Dimension) -> DataFrame:
    return (
        members.groupBy(_natural_key_hash(dimension).alias("shared_hash"))
        .count()
        .filter("count > 1")
        .drop("count")
    )


def _assign_surrogate_keys(
    members: DataFrame, colliding_hashes: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add a surrogate key to each member. Members without a hash collision skip the window shuffle."""
    collisions = _broadcast_if_small(colliding_hashes)
    is_collision = _natural_key_hash(dimension) == F.col("shared_hash")
    offset = (
        F.row_number().over(
            Window.partitionBy(_natural_key_hash(dimension)).orderBy(dimension.id)
        )
        - 1
    )
    non_colliding = members.join(collisions, is_collision, "left_anti").withColumn(
        dimension.key, _natural_key_hash(dimension)
    )
    colliding = members.join(collisions, is_collision, "left_semi").withColumn(
        dimension.key, _natural_key_hash(dimension) + offset
    )
    return non_colliding.unionByName(colliding)


def _build_date_dimension(order_facts: DataFrame) -> DataFrame:
    null_member = order_facts.sparkSession.range(1).select(F.lit(None).cast("date"))
    dates = calendar_spine(order_facts, [], "purchase_date").union(null_member)
    date_column = "purchase_date"
    periods = {
        "week_start": start_of_week(date_column),
        "month": start_of_month(date_column),
    }
    return dates.withColumns(
        {**periods, "is_inferred": F.lit(False), "date_key": _date_key()}
    )


def _get_collision_keys(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the natural-to-surrogate key mapping for members with a non-zero collision offset."""
    collision_keys = members.filter(
        F.col(dimension.key) != _natural_key_hash(dimension)
    ).select(dimension.id, dimension.key)
    return _broadcast_if_small(collision_keys)


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_COLLISIONS else df


def _with_surrogate_key(
    facts: DataFrame, collision_keys: DataFrame, dimension: Dimension
) -> DataFrame:
    return lookup(facts, collision_keys, dimension.id).withColumn(
        dimension.key, F.coalesce(dimension.key, _natural_key_hash(dimension))
    )


def _natural_key_hash(dimension: Dimension) -> Column:
    return F.xxhash64(dimension.id).bitwiseAND(-(2**COLLISION_BITS))


def _date_key() -> Column:
    day = F.col("purchase_date")
    return F.zeroifnull(
        F.year(day).cast("bigint") * 10_000 + F.month(day) * 100 + F.day(day)
    )
