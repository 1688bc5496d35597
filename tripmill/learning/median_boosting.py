"""A regressor that is robust to outliers in the training data.

Uses gradient boosting with absolute loss and lookup tables as weak learners: each stage stores
the median residual per group of its categorical columns. Fitting a stage is one grouped
aggregation over all rows, and predicting is one join per stage. The target should be
log-scaled, so that medians can be computed to three decimal places in bounded memory.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from tripmill.operators.joins import broadcast_if_small
from tripmill.operators.quantiles import binned_percentile
from tripmill.sources.scratch import materialize

# Shrinkage prior: the effect of a group with this many rows is halved. Unseen groups have no effect.
_PRIOR_ROWS = 3


@dataclass(frozen=True)
class MedianBoosting:
    """A fitted model: the global median and one lookup table per stage with each group's `effect`."""

    base: float
    effects: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, target: str, stages: Sequence[Sequence[str]]
    ) -> "MedianBoosting | None":
        """Fit one stage per list of columns, in order. Return None if there is no training data."""
        base = df.agg(binned_percentile(col(target), 0.5)).first()[0]
        if base is None:
            return None
        model = cls(base)
        median_residual = binned_percentile(col(target) - col("prediction"), 0.5)
        shrinkage = count("*") / (count("*") + _PRIOR_ROWS)
        for columns in stages:
            stage_effects = (
                model.predict(df)
                .groupBy(*columns)
                .agg((median_residual * shrinkage).alias("effect"))
            )
            model = cls(base, (*model.effects, materialize(stage_effects)))
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a non-null `prediction` column."""
        df = df.withColumn("prediction", lit(self.base))
        updated_prediction = col("prediction") + coalesce("effect", lit(0.0))
        for stage_effects in self.effects:
            joined = df.join(
                broadcast_if_small(stage_effects), stage_effects.columns[:-1], "left"
            )
            df = joined.withColumn("prediction", updated_prediction).drop("effect")
        return df
