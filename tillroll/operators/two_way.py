"""Ridge regression for a two-way crossed effects model, such as subject and rater effects in ratings.

The subject effects `a` and the rater effects `b` minimise

    sum((value - a - b)^2) + penalty * (sum(a^2) + sum(b^2)).

Let N be the matrix of row counts per subject and rater, let Da and Db be diagonal matrices of each one's row count
plus the penalty, and let Sa and Sb be their sums of values. Eliminating `b` from the normal equations gives

    (Da - N Db^-1 N') a = Sa - N Db^-1 Sb,

which is solved by the conjugate gradient method, preconditioned with Da. Alternating least squares would be simpler,
but converges slowly when a few subjects or raters have many rows. The variant used here needs one reduction per
iteration (Chronopoulos and Gear, 1989). Vectors are DataFrames; only three scalars per iteration are collected.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.operators.sizes import get_shuffle_parallelism
from tillroll.operators.skew import SALT_COLUMN, find_hot_keys
from tillroll.sources.folders import materialize

_MIN_PAIRS_PER_PARTITION = 100_000

Transform = Callable[[DataFrame], DataFrame]


def fit_subject_effects(
    df: DataFrame,
    subject: str,
    rater: str,
    value: Column,
    penalty: float,
    tolerance: float = 1e-7,
    max_steps: int = 200,
) -> DataFrame:
    """Estimate each subject's `effect` to within `tolerance` of the exact solution. Inputs must be non-null."""
    if penalty <= 0:
        raise ValueError("the effects are only unique with a positive penalty")
    pairs = materialize(
        df.groupBy(F.col(subject).alias("subject"), F.col(rater).alias("rater")).agg(
            F.count("*").alias("n"), F.sum(value).alias("total")
        )
    )
    diagonal = F.sum("n") + penalty
    weighted_sum = F.sum(F.col("n") * F.col("x"))
    # Adaptive query execution doesn't coalesce cached partitions, so derive the partition count from the data size.
    partitions = min(
        2 + pairs.count() // _MIN_PAIRS_PER_PARTITION,
        get_shuffle_parallelism(pairs.sparkSession),
    )

    with (
        _cached_pair_join(pairs, "subject", partitions) as join_on_subject,
        _cached_pair_join(pairs, "rater", partitions) as join_on_rater,
    ):

        def apply_off_diagonal(vector: DataFrame) -> DataFrame:
            """Compute the matrix-vector product N Db^-1 N' x."""
            rater_vector = (
                join_on_subject(vector)
                .groupBy("rater")
                .agg((weighted_sum / diagonal).alias("x"))
            )
            return (
                join_on_rater(rater_vector)
                .groupBy("subject")
                .agg(weighted_sum.alias("returned"))
            )

        rater_means = pairs.groupBy("rater").agg((F.sum("total") / diagonal).alias("x"))
        system_df = materialize(
            join_on_rater(rater_means)
            .groupBy("subject")
            .agg(
                diagonal.alias("weight"),
                (F.sum("total") - weighted_sum).alias("residual"),
            )
        )
        # Each equation is diagonally dominant by at least the penalty, so the residuals bound the error.
        effects_df = _solve_conjugate_gradient(
            system_df, apply_off_diagonal, tolerance * penalty, max_steps
        )
    return effects_df.withColumnRenamed("subject", subject)


@contextmanager
def _cached_pair_join(
    pairs: DataFrame, key: str, partitions: int
) -> Iterator[Transform]:
    """Yield a function that joins the pairs to a vector on `key` without reshuffling the pairs.

    The pairs are cached after salting and repartitioning. A lost partition is recomputed from the materialized table.
    """
    hot_keys = find_hot_keys(pairs, [key])
    join_keys = [key, SALT_COLUMN] if hot_keys else [key]
    cached_df = (
        (hot_keys.salted(pairs) if hot_keys else pairs)
        .repartition(partitions, *join_keys)
        .persist()
    )
    try:
        yield lambda vector: cached_df.join(
            (hot_keys.copied(vector) if hot_keys else vector).hint("shuffle_hash"),
            join_keys,
        )
    finally:
        cached_df.unpersist()


def _solve_conjugate_gradient(
    system_df: DataFrame, off_diagonal: Transform, max_residual: float, max_steps: int
) -> DataFrame:
    """Solve `weight * effect - off_diagonal(effect) = residual`, materializing the state on every iteration."""
    state_df = system_df.withColumns(
        dict.fromkeys(["effect", "direction", "image"], F.lit(0.0))
    )
    residual = F.col("residual")
    precond_residual = residual / F.col("weight")
    residual_matvec = residual - F.col("returned")
    metrics = [
        F.sum(precond_residual * residual).alias("energy"),
        F.sum(precond_residual * residual_matvec).alias("curvature"),
        F.coalesce(F.max(F.abs(residual)), F.lit(0.0)).alias("worst"),
    ]
    prev_gamma = prev_alpha = None
    for _ in range(max_steps):
        observation = Observation()
        product_df = off_diagonal(
            state_df.select("subject", precond_residual.alias("x"))
        )
        state_df = materialize(
            state_df.join(product_df, "subject").observe(observation, *metrics)
        )
        gamma, delta, residual_norm = (
            observation.get[name] for name in ("energy", "curvature", "worst")
        )
        if residual_norm <= max_residual:
            return state_df.select("subject", "effect")

        beta = gamma / prev_gamma if prev_gamma else 0.0
        alpha = gamma / (delta - beta * gamma / prev_alpha if prev_alpha else delta)
        direction = precond_residual + F.col("direction") * beta
        direction_matvec = residual_matvec + F.col("image") * beta
        state_df = state_df.select(
            "subject",
            "weight",
            (F.col("effect") + direction * alpha).alias("effect"),
            (residual - direction_matvec * alpha).alias("residual"),
            direction.alias("direction"),
            direction_matvec.alias("image"),
        )
        prev_gamma, prev_alpha = gamma, alpha
    raise ArithmeticError(f"the effects had not settled after {max_steps} steps")
