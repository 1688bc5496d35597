"""Models that train on trips picked up before a split date and score the remaining trips.

Each returns an empty DataFrame if there is no training data.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expm1,
    greatest,
    least,
    lit,
    log1p,
)

from tripmill.learning.features import with_features
from tripmill.learning.median_boosting import MedianBoosting
from tripmill.model.fields import ROUTE_COLUMNS
from tripmill.model.staging import MAX_MINUTES
from tripmill.sources.scratch import materialize

CARD_PAYMENT_TYPE = 1

_FARE_STAGES = (
    ("distance_band",),
    ("rate_code_id", "distance_band"),
    ("rate_code_id", "distance_class", "duration_band"),
    (*ROUTE_COLUMNS, "has_distance"),
)
_DURATION_STAGES = (
    ("distance_band",),
    ("is_weekend", "hour"),
    (*ROUTE_COLUMNS, "has_distance"),
)
_TIP_FEATURES = (
    "vendor_id",
    "rate_code_id",
    *ROUTE_COLUMNS,
    "hour",
    "is_weekend",
    "distance_class",
    "fare_band",
)
# The tip model's L2 penalty, expressed as a row count so that it weakens as the training set grows.
_TIP_PRIOR_ROWS = 5
# The L2 penalty gives the loss a unique minimum, so training stops on tolerance alone.
_CONVERGENCE_PARAMS = {"tol": 1e-6, "maxIter": 2**31 - 1}


def _train_test_split(
    trips: DataFrame, split: date, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split trips into train (before `split`) and test sets, materialized because fitting makes several passes."""
    is_train = col("pickup_datetime").cast("date") < lit(split)
    df = materialize(
        with_features(trips).select("trip_id", *columns, is_train.alias("is_earlier"))
    )
    return df.filter("is_earlier"), df.filter("NOT is_earlier")


def _fit_and_predict(
    trips: DataFrame, split: date, target: str, stages: Sequence[Sequence[str]]
) -> DataFrame:
    """Fit and predict a non-negative target. The log transform makes the stage effects multiplicative."""
    feature_cols = sorted({name for stage in stages for name in stage})
    train_df, test_df = _train_test_split(trips, split, [target, *feature_cols])
    model = MedianBoosting.fit(
        train_df.withColumn("log_target", log1p(target)), "log_target", stages
    )
    scored = (
        model.predict(test_df)
        if model
        else test_df.filter(lit(False)).withColumn("prediction", lit(0.0))
    )
    return scored.select(
        "trip_id", target, greatest(expm1("prediction"), lit(0.0)).alias("prediction")
    )


def predict_fares(trips: DataFrame, split: date) -> DataFrame:
    """Predict each test trip's fare from its distance, duration, rate code and zones."""
    return _fit_and_predict(
        trips, split, "fare_amount", _FARE_STAGES
    ).withColumnRenamed("prediction", "predicted_fare")


def predict_durations(trips: DataFrame, split: date) -> DataFrame:
    """Predict each test trip's duration in minutes from its distance, zones and pickup time."""
    scored = _fit_and_predict(trips, split, "trip_duration_minutes", _DURATION_STAGES)
    return scored.withColumn(
        "predicted_minutes", least("prediction", lit(MAX_MINUTES))
    ).drop("prediction")


def predict_generous_tips(trips: DataFrame, split: date) -> DataFrame:
    """Predict the probability of a tip of at least 20% for test card payments, using logistic regression.

    Features are hashed, so the model's size is fixed and unseen or null values need no handling.
    """
    card_trips = trips.filter(
        (col("payment_type_id") == CARD_PAYMENT_TYPE) & (col("fare_amount") > 0)
    )
    labelled = card_trips.withColumn(
        "is_generous", 5 * col("tip_amount") >= col("fare_amount")
    )
    train_df, test_df = _train_test_split(
        labelled, split, ["is_generous", *_TIP_FEATURES]
    )
    n_train, n_positive = train_df.agg(count("*"), count_if("is_generous")).first()
    if n_positive in (0, n_train):
        scored = test_df.filter(lit(n_train > 0)).withColumn(
            "probability", lit(float(n_positive > 0))
        )
    else:
        feature_cols = list(_TIP_FEATURES)
        hasher = FeatureHasher(
            numFeatures=1 << 14,
            inputCols=feature_cols,
            categoricalCols=feature_cols,
            outputCol="features",
        )
        examples = hasher.transform(train_df).withColumn(
            "label", col("is_generous").cast("double")
        )
        estimator = LogisticRegression(
            regParam=_TIP_PRIOR_ROWS / n_train,
            standardization=False,
            **_CONVERGENCE_PARAMS
        )
        scored = estimator.fit(examples).transform(hasher.transform(test_df))
        scored = scored.withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    return scored.select("trip_id", "is_generous", "probability")
