"""Markov chain absorption probabilities from observed state transitions."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.folders import materialize

# Up to this many distinct transitions, iterating a matrix on the driver is far cheaper than one Spark job per step.
MAX_LOCAL_MOVES = 1_000


def absorption_by_step(
    moves: DataFrame,
    source: str,
    destination: str,
    weight: str,
    target: str,
    steps: int,
) -> DataFrame:
    """Return the `probability` of having reached `target` from each `state` after each 1-based `step`.

    `moves` has one row per pair of string states, with a positive weight. A transition's probability is its share
    of the source state's total outgoing weight. The target and any state without outgoing transitions are
    absorbing, and are omitted from the result.
    """
    moves = moves.select(
        F.col(source).alias("state"),
        F.col(destination).alias("next_state"),
        F.col(weight).alias("weight"),
    ).where(F.col("state") != target)
    local_moves = moves.take(MAX_LOCAL_MOVES + 1)
    if len(local_moves) <= MAX_LOCAL_MOVES:
        return _absorption_by_matrix(moves.sparkSession, local_moves, target, steps)
    return _absorption_by_joins(materialize(moves), target, steps)


def _absorption_by_matrix(
    spark: SparkSession, moves: list[Row], target: str, steps: int
) -> DataFrame:
    states = sorted({move.state for move in moves})
    state_index = {state: position for position, state in enumerate(states)}
    transitions = np.zeros((len(states),) * 2)
    target_weight = np.zeros(len(states))
    out_weight = np.zeros(len(states))
    for state, next_state, weight in moves:
        out_weight[state_index[state]] += weight
        if next_state == target:
            target_weight[state_index[state]] += weight
        elif next_state in state_index:
            transitions[state_index[state], state_index[next_state]] += weight

    probabilities = np.zeros((steps + 1, len(states)))
    for step in range(steps):
        probabilities[step + 1] = (
            target_weight + transitions @ probabilities[step]
        ) / out_weight
    columns = {
        "state": pa.array(states * steps, pa.string()),
        "step": np.repeat(np.arange(1, steps + 1, dtype=np.int32), len(states)),
        "probability": probabilities[1:].ravel(),
    }
    return spark.createDataFrame(pa.table(columns))


def _absorption_by_joins(moves: DataFrame, target: str, steps: int) -> DataFrame:
    next_probability = F.when(F.col("next_state") == target, 1.0).otherwise(
        F.coalesce("probability", F.lit(0.0))
    )
    probability = F.sum(F.col("weight") * next_probability) / F.sum("weight")
    result_df = step_df = moves.select(
        "state", F.lit(0).alias("step"), F.lit(0.0).alias("probability")
    ).limit(0)
    for step in range(1, steps + 1):
        next_df = moves.join(
            step_df.select(F.col("state").alias("next_state"), "probability"),
            "next_state",
            "left",
        )
        step_df = materialize(
            next_df.groupBy("state").agg(
                F.lit(step).alias("step"), probability.alias("probability")
            )
        )
        result_df = result_df.unionByName(step_df)
    return result_df
