"""Additive model of a numeric target: a baseline plus one regularized effect per factor, such as courier or hour.

Effects are stored as DataFrames and never collected to the driver, so factors can have any cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.skew import join_skewed
from tillroll.sources.folders import materialize

Factor = Sequence[str]


@dataclass(frozen=True)
class StagewiseEffects:
    """An additive model that fits its factors sequentially, each to the residuals of the previous ones."""

    base: float
    effects: tuple[tuple[Factor, DataFrame], ...] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: Column,
        factors: Sequence[Factor],
        *,
        shrinkage: float,
        default: float,
        weight: Column | None = None,
    ) -> Self:
        """Fit the model with one aggregation per factor.

        A level's effect is its mean residual, smoothed with `shrinkage` zero-residual pseudo-observations so that
        rare levels stay near zero. `default` is the baseline when there is no usable training data.
        """
        weight = F.lit(1) if weight is None else weight
        baseline = df.agg(F.try_divide(F.sum(target * weight), F.sum(weight))).first()[
            0
        ]
        model = cls(default if baseline is None else baseline)
        for factor in factors:
            weighted_residual = (target - F.col("_fitted")) * weight
            effect = (F.sum(weighted_residual) / (F.sum(weight) + shrinkage)).alias(
                "_effect"
            )
            effects_df = materialize(
                model.predict(df, "_fitted").groupBy(*factor).agg(effect)
            )
            model = cls(model.base, (*model.effects, (factor, effects_df)))
        return model

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`. Null and unseen levels contribute zero."""
        df = df.withColumn(output_col, F.lit(self.base))
        for factor, effects_df in self.effects:
            df = join_skewed(df, effects_df, factor, "left")
            df = df.withColumn(
                output_col, F.col(output_col) + F.coalesce("_effect", F.lit(0.0))
            ).drop("_effect")
        return df
