"""Estimate supplier lead times, controlling for destination state.

Lead time is modelled as the overall mean, plus a supplier effect, plus a state effect, with a ridge penalty on all
effects. Given the state effects, each supplier's effect has a closed form, so only the state effects need solving.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from waybill.model.dimensions import with_customer_state
from waybill.operators.joins import lookup
from waybill.sources.scratch import materialize, release

RIDGE_PENALTY = 10.0

# Maximum number of states for which the normal equations (at most 2 MB) are solved directly.
MAX_DIRECT_STATES = 500

# Backfitting has converged when no state effect changes by more than this many days.
CONVERGENCE_TOLERANCE = 1e-9
MAX_SWEEPS = 1000


def estimate_adjusted_lead_times(
    order_facts: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    penalty: float = RIDGE_PENALTY,
    max_direct_states: int = MAX_DIRECT_STATES,
) -> DataFrame:
    """Return each supplier's mean lead time, both as observed and adjusted to an average destination state."""
    delivered = with_customer_state(
        order_facts.filter(F.isnotnull("lead_time_days")), customers
    )
    observations = lookup(
        items.select("order_id", "seller_id").dropna().distinct(),
        delivered,
        "order_id",
        "inner",
    )
    cells = observations.groupBy("seller_id", "customer_state").agg(
        F.count("*").alias("orders"), F.sum("lead_time_days").alias("days")
    )
    cells = materialize(cells, "lead-time-cells")
    global_mean = cells.agg(F.zeroifnull(F.sum("days") / F.sum("orders"))).first()[0]
    cells = cells.withColumn("excess", F.col("days") - F.col("orders") * global_mean)

    state_totals = cells.groupBy("customer_state").agg(
        F.sum("orders").alias("orders"), F.sum("excess").alias("excess")
    )
    states = state_totals.take(max_direct_states + 1)
    if 0 < len(states) <= max_direct_states:
        state_effects = _solve_normal_equations(cells, states, penalty)
    else:
        state_effects = _solve_by_backfitting(cells, penalty)
    return (
        lookup(cells, state_effects, "customer_state")
        .groupBy("seller_id")
        .agg(
            F.sum("orders").alias("orders"),
            (F.sum("days") / F.sum("orders")).alias("avg_lead_days"),
            (global_mean + _ridge_effect(penalty)).alias("adjusted_lead_days"),
        )
    )


def _ridge_effect(penalty: float) -> Column:
    """Return an aggregate expression for a group's ridge estimate, given the other factor's ``effect`` in each cell."""
    return F.sum(F.col("excess") - F.col("orders") * F.col("effect")) / (
        F.sum("orders") + penalty
    )


def _solve_normal_equations(
    cells: DataFrame, states: list[Row], penalty: float
) -> DataFrame:
    """Solve for state effects by eliminating supplier effects from the normal equations (Schur complement).

    The subtracted term is a Gram matrix, which is computed in a single pass.
    """
    state_names = [state.customer_state for state in states]
    supplier_stats = cells.groupBy("seller_id").agg(
        F.map_from_entries(F.collect_list(F.struct("customer_state", "orders"))).alias(
            "by_state"
        ),
        F.sum("excess").alias("excess"),
        F.sqrt(F.sum("orders") + penalty).alias("scale"),
    )
    entries = [
        *[F.zeroifnull(F.col("by_state")[name]) for name in state_names],
        F.col("excess"),
    ]
    vectors = supplier_stats.select(
        array_to_vector(F.array(*[entry / F.col("scale") for entry in entries])).alias(
            "row"
        )
    )
    gram = (
        RowMatrix(MLUtils.convertVectorColumnsFromML(vectors), numCols=len(entries))
        .computeGramianMatrix()
        .toArray()
    )
    schur_complement = (
        np.diag([state.orders + penalty for state in states]) - gram[:-1, :-1]
    )
    effects = np.linalg.solve(
        schur_complement, np.array([state.excess for state in states]) - gram[:-1, -1]
    )
    return cells.sparkSession.createDataFrame(
        pa.table({"customer_state": state_names, "effect": effects})
    )


def _solve_by_backfitting(cells: DataFrame, penalty: float) -> DataFrame:
    """Alternately fit supplier and state effects, keeping both as DataFrames, until the state effects converge."""

    def fit_effects(
        factor: str, other_effects: DataFrame, other_factor: str
    ) -> DataFrame:
        return (
            lookup(cells, other_effects, other_factor)
            .groupBy(factor)
            .agg(_ridge_effect(penalty).alias("effect"))
        )

    state_effects = materialize(
        cells.select("customer_state", F.lit(0.0).alias("effect")).distinct(),
        "state-effects",
    )
    for _ in range(MAX_SWEEPS):
        supplier_effects = materialize(
            fit_effects("seller_id", state_effects, "customer_state"),
            "supplier-effects",
        )
        # A constant offset between the factors affects only the penalty, and backfitting alone converges to it slowly.
        offset = (
            supplier_effects.select("effect")
            .union(state_effects.select(-F.col("effect")))
            .select(F.avg("effect"))
            .scalar()
        )
        recentered = supplier_effects.withColumn("effect", F.col("effect") - offset)
        previous_effects = state_effects
        state_effects = materialize(
            fit_effects("customer_state", recentered, "seller_id"), "state-effects"
        )
        comparison = state_effects.join(
            previous_effects.withColumnRenamed("effect", "previous"), "customer_state"
        )
        has_converged = comparison.filter(
            F.abs(F.col("effect") - F.col("previous")) > CONVERGENCE_TOLERANCE
        ).isEmpty()
        release(supplier_effects, previous_effects)
        if has_converged:
            return state_effects
    raise ArithmeticError(f"the state effects did not converge in {MAX_SWEEPS} sweeps")
