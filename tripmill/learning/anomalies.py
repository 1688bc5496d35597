"""Score valid trips against their peer groups to detect anomalies that validation rules miss."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    concat_ws,
    count,
    greatest,
    inline,
    lit,
    log1p,
    sqrt,
    struct,
)

from tripmill.learning.features import with_features
from tripmill.model.fields import CHARGES, ROUTE_COLUMNS
from tripmill.model.measures import unexplained_amount
from tripmill.operators.joins import broadcast_if_small
from tripmill.operators.quantiles import binned_percentile
from tripmill.sources.scratch import materialize

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Shrinkage prior: deviations in a peer group of this size are halved.
_PRIOR_PEERS = 3


class _Signal(NamedTuple):
    """A value to score, the columns that define its peer group, and a noise floor for its spread."""

    value: Column
    peers: tuple[str, ...]
    min_spread: float


def _signals() -> dict[str, _Signal]:
    surcharges = sum(
        col(name).cast("double")
        for name in CHARGES
        if name not in ("fare_amount", "tip_amount")
    )
    tip_rate = col("tip_amount").cast("double") / (
        col("fare_amount").cast("double") + 1
    )
    return {
        "distance": _Signal(log1p("trip_distance_miles"), ROUTE_COLUMNS, 0.2),
        "duration": _Signal(
            log1p("trip_duration_minutes"),
            ("distance_class", "is_weekend", "hour"),
            0.2,
        ),
        "fare": _Signal(log1p("fare_amount"), ("distance_band", "rate_code_id"), 0.15),
        "tip": _Signal(asinh(tip_rate), ("payment_type_id",), 0.1),
        "surcharges": _Signal(asinh(surcharges), ("pickup_location_id",), 0.5),
        "total": _Signal(asinh(unexplained_amount()), ("vendor_id",), 0.5),
    }


def score_anomalies(trips: DataFrame) -> DataFrame:
    """Return each trip's `anomaly_score`, its top contributor `main_signal`, and all six deviations.

    A deviation is a robust z-score: the distance from the peer group's median, scaled by its
    normalized IQR. The signals are distance by route, duration by distance and hour, fare by
    distance and rate code, tip by payment type, surcharges by zone, and the part of the total that
    the itemized charges do not explain. The score is the Euclidean norm of the deviations.
    Most trips score below 3; scores above 8 are worth investigating.
    """
    signals = _signals()
    signal_cols = (
        struct(
            concat_ws("|", lit(name), *signal.peers).alias("peers"),
            signal.value.alias("value"),
        ).alias(name)
        for name, signal in signals.items()
    )
    df = materialize(with_features(trips).select("trip_id", *signal_cols))
    quartiles = binned_percentile(col("value"), [0.25, 0.5, 0.75])
    peer_groups = df.select(inline(array(*signals))).groupBy("peers")
    peer_stats = broadcast_if_small(
        materialize(
            peer_groups.agg(quartiles.alias("quartiles"), count("*").alias("size"))
        )
    )

    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    shrinkage = col("size") / (col("size") + _PRIOR_PEERS)
    for name, signal in signals.items():
        spread = greatest((q3 - q1) / _NORMAL_IQR, lit(signal.min_spread))
        deviation = shrinkage * (col(name).value - median) / spread
        joined = df.join(peer_stats, col(name).peers == col("peers"), "left")
        df = joined.withColumn(name, deviation).drop(*peer_stats.columns)

    max_deviation = greatest(
        *(
            struct(F.abs(name).alias("size"), lit(name).alias("signal"))
            for name in signals
        )
    )
    return df.select(
        "trip_id",
        sqrt(sum(col(name) ** 2 for name in signals)).alias("anomaly_score"),
        max_deviation.signal.alias("main_signal"),
        *(col(name).alias(f"{name}_deviation") for name in signals),
    )
