"""The 57 data quality checks that run on every build."""

from tripmill.model.dictionaries import DICTIONARIES
from tripmill.model.fields import ROUTE_COLUMNS
from tripmill.model.gold import FOREIGN_KEYS
from tripmill.model.staging import REJECT_REASONS
from tripmill.operators.checks import Expectation
from tripmill.operators.rules import ISSUE_COLUMN

PRIMARY_KEYS = {
    **{dictionary.name: dictionary.key for dictionary in DICTIONARIES},
    "silver_trips": "trip_id",
    "rejected_trips": "source_record_id",
    "silver_zones": "location_id",
    "fact_trips": "trip_id",
    **{fk.dimension: fk.key for fk in FOREIGN_KEYS},
}

_TIMES = ("pickup_datetime", "dropoff_datetime")
_REQUIRED = {
    "silver_trips": (
        *_TIMES,
        *ROUTE_COLUMNS,
        "rate_code_id",
        "total_amount",
        "source_month",
        "loaded_at",
    ),
    "fact_trips": ("trip_distance_miles", "trip_duration_minutes", "total_amount"),
}

SUITE = (
    *(Expectation(table, key, unique=True) for table, key in PRIMARY_KEYS.items()),
    *(
        Expectation(table, column)
        for table, columns in _REQUIRED.items()
        for column in columns
    ),
    *(
        Expectation("fact_trips", fk.column, parent=(fk.dimension, fk.key))
        for fk in FOREIGN_KEYS
    ),
    Expectation("rejected_trips", ISSUE_COLUMN, accepted=REJECT_REASONS),
)
