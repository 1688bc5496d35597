"""Field definitions, keys, lineage columns and schemas for trip records."""

from pyspark.sql.types import BooleanType, DecimalType, TimestampNTZType

from tripmill.functions.numbers import MONEY_TYPE, INTEGER_DECIMAL_TYPE
from tripmill.operators.conform import Field

# The twenty trip fields and their source column names, in Silver column order.
TRIP_FIELDS = (
    Field("vendor_id", ("VendorID",), INTEGER_DECIMAL_TYPE),
    Field("pickup_datetime", ("tpep_pickup_datetime",), TimestampNTZType()),
    Field("dropoff_datetime", ("tpep_dropoff_datetime",), TimestampNTZType()),
    Field("passenger_count", ("passenger_count",), INTEGER_DECIMAL_TYPE),
    Field("trip_distance_miles", ("trip_distance",), MONEY_TYPE),
    Field("rate_code_id", ("RatecodeID",), INTEGER_DECIMAL_TYPE),
    Field("is_store_and_forward", ("store_and_fwd_flag",), BooleanType()),
    Field("pickup_location_id", ("PULocationID",), INTEGER_DECIMAL_TYPE),
    Field("dropoff_location_id", ("DOLocationID",), INTEGER_DECIMAL_TYPE),
    Field("payment_type_id", ("payment_type",), INTEGER_DECIMAL_TYPE),
    Field("fare_amount", ("fare_amount",), MONEY_TYPE),
    Field("extra_amount", ("extra",), MONEY_TYPE),
    Field("mta_tax_amount", ("mta_tax",), MONEY_TYPE),
    Field("tip_amount", ("tip_amount",), MONEY_TYPE),
    Field("tolls_amount", ("tolls_amount",), MONEY_TYPE),
    Field("improvement_surcharge_amount", ("improvement_surcharge",), MONEY_TYPE),
    Field("total_amount", ("total_amount",), MONEY_TYPE),
    Field("congestion_surcharge_amount", ("congestion_surcharge",), MONEY_TYPE),
    Field("airport_fee_amount", ("Airport_fee", "airport_fee"), MONEY_TYPE),
    Field("cbd_congestion_fee_amount", ("cbd_congestion_fee",), MONEY_TYPE),
)
TRIP_COLUMNS = tuple(field.name for field in TRIP_FIELDS)
NUMBER_FIELDS = tuple(
    field for field in TRIP_FIELDS if isinstance(field.data_type, DecimalType)
)
TIME_FIELDS = tuple(
    field for field in TRIP_FIELDS if isinstance(field.data_type, TimestampNTZType)
)
KNOWN_RAW_KEYS = tuple(key for field in TRIP_FIELDS for key in field.raw_keys)

# The nine charge columns that should sum to `total_amount`.
CHARGES = tuple(
    name for name in TRIP_COLUMNS if name.endswith("_amount") and name != "total_amount"
)

# Meters report 0 passengers when no count was entered.
SENTINELS = {"passenger_count": 0}
# Rate code 99 means "not reported". A missing charge means none applied; a missing fare is a data quality error.
DEFAULTS = {"rate_code_id": 99} | {name: 0 for name in CHARGES if name != "fare_amount"}

# `is_store_and_forward` comes last because it was added to the content key after the other fields.
LEGACY_TRIP_KEY = tuple(name for name in TRIP_COLUMNS if name != "is_store_and_forward")
TRIP_KEY = (*LEGACY_TRIP_KEY, "is_store_and_forward")

ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id")
POSITION_COLUMNS = ("source_file", "file_row_number")
LINEAGE_COLUMNS = ("source_month", *POSITION_COLUMNS, "loaded_at")
# Deduplication keeps the first record of each trip when ordered by these columns.
LOAD_ORDER = ("loaded_at", *POSITION_COLUMNS)

BRONZE_SCHEMA = """
    raw_record string, source_month string, source_file string, file_row_number bigint, loaded_at timestamp
"""
LANDED_SCHEMA = """
    source_month string, source_file string, file_row_number bigint,
    vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count bigint, trip_distance double, ratecodeid bigint, store_and_fwd_flag string,
    pulocationid bigint, dolocationid bigint, payment_type bigint, fare_amount double, extra double,
    mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double,
    total_amount double, congestion_surcharge double, airport_fee double, cbd_congestion_fee double
"""
