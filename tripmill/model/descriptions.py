"""Table and column descriptions for Bronze, Silver and Gold, stored with the data on every write."""

from tripmill.sources.table import TableDescription

_LINEAGE = {
    "source_month": "Month of the delivered file, as YYYY-MM.",
    "source_file": "Delivered file that held the row, relative to the landing folder.",
    "file_row_number": "Position of the row in its file, from 1.",
    "loaded_at": "Instant at which the row was loaded into Bronze.",
}

_TRIP = _LINEAGE | {
    "trip_id": "MD5 of the twenty standardized fields, which all copies of a trip share.",
    "source_record_id": "MD5 of file and position, which tells equal records apart.",
    "vendor_id": "Code of the meter's vendor, as it was sent.",
    "pickup_datetime": "Wall-clock time at which the meter was started.",
    "dropoff_datetime": "Wall-clock time at which the meter was stopped.",
    "passenger_count": "Number of riders; null if it was not captured.",
    "trip_distance_miles": "Miles driven according to the meter.",
    "rate_code_id": "Code of the tariff in force; 99 if none was sent.",
    "is_store_and_forward": "Whether the meter kept the record and sent it later; null if unknown.",
    "pickup_location_id": "Zone in which the trip began.",
    "dropoff_location_id": "Zone in which the trip ended.",
    "payment_type_id": "Code of the means of payment, as it was sent.",
    "fare_amount": "Price for time and distance, before all other charges.",
    "extra_amount": "Miscellaneous extras, such as for nights; 0 if absent.",
    "mta_tax_amount": "Tax for the transit authority; 0 if absent.",
    "tip_amount": "Tip that the meter recorded; 0 if absent.",
    "tolls_amount": "Bridge and road tolls; 0 if absent.",
    "improvement_surcharge_amount": "Flat surcharge for improving the service; 0 if absent.",
    "total_amount": "What the rider was charged in all, as the meter reported it.",
    "congestion_surcharge_amount": "Surcharge for the congestion area; 0 if absent.",
    "airport_fee_amount": "Fee for a pickup at an airport; 0 if absent.",
    "cbd_congestion_fee_amount": "Fee for entering the central business district; 0 if absent.",
    "trip_duration_minutes": "Minutes from pickup to drop-off, counted in whole seconds.",
    "has_invalid_numeric": "Whether a numeric field was present but could not be converted.",
    "dq_issue": "First quality rule that the record breaks; null for a valid trip.",
}

_FACT = _TRIP | {
    "pickup_date_key": "Day of the pickup as YYYYMMDD, a key of dim_date.",
    "pickup_time_key": "Minute of the pickup as HHMM, a key of dim_time.",
    "dropoff_date_key": "Day of the drop-off as YYYYMMDD, a key of dim_date.",
    "dropoff_time_key": "Minute of the drop-off as HHMM, a key of dim_time.",
    "vendor_id": "Meter's vendor, a key of dim_vendor; -1 if null or unlisted.",
    "payment_type_id": "Means of payment, a key of dim_payment_type; -1 if null or unlisted.",
    "rate_code_id": "Tariff in force, a key of dim_rate_code; 99 if none was sent and -1 if unlisted.",
}

_ZONE = _LINEAGE | {
    "location_id": "Number by which trips refer to the zone.",
    "borough": "Borough in which the zone lies.",
    "zone_name": "Name of the neighbourhood, which zones may share.",
    "service_zone": "Kind of taxi service that the zone gets.",
    "is_airport": "Whether the zone is one of the three airports.",
}

_DATE = {
    "date_key": "The day as the number YYYYMMDD.",
    "date_day": "The day as a calendar date.",
    "year": "Calendar year, with four digits.",
    "quarter": "Quarter of the year, from 1 to 4.",
    "month": "Month of the year, from 1 to 12.",
    "month_name": "Spanish name of the month.",
    "year_month": "Year and month as YYYY-MM.",
    "day_of_month": "Day within its month, from 1.",
    "day_of_week": "ISO weekday, from 1 for Monday to 7 for Sunday.",
    "day_name": "Spanish name of the weekday.",
    "week_of_year": "ISO week number, from 1 to 53.",
    "is_weekend": "Whether the day is a Saturday or a Sunday.",
}

_TIME = {
    "time_key": "The minute of the day as the number HHMM.",
    "hour": "Hour on the clock, from 0 to 23.",
    "minute": "Minute within the hour, from 0 to 59.",
    "time_label": "The time written as HH:MM.",
    "day_period": "Spanish name of the six-hour part of the day.",
    "is_rush_hour": "Whether the time lies from 07:00 to 09:59 or from 16:00 to 19:59.",
}

_CODES = {
    "vendor_id": "Code that meters send for their vendor; -1 stands for all unlisted ones.",
    "vendor_name": "Company that supplies the meter.",
    "payment_type_id": "Code that meters send for the means of payment; -1 stands for all unlisted ones.",
    "payment_type_name": "Short label of the means of payment.",
    "payment_type_description": "Longer explanation of the means of payment, if there is one.",
    "rate_code_id": "Code that meters send for the tariff; -1 stands for all unlisted ones.",
    "rate_code_name": "Short label of the tariff.",
    "rate_code_description": "Longer explanation of the tariff, if there is one.",
}

DESCRIPTIONS = {
    "bronze_trips": TableDescription(
        "Every delivered trip row, whole and uncleaned, once per file and position.",
        _LINEAGE
        | {
            "raw_record": "The delivered row as a JSON object, with its own keys and spellings."
        },
    ),
    "zone_lookup": TableDescription(
        "The latest delivered zone list, all as text and uncleaned.", _ZONE
    ),
    "silver_trips": TableDescription(
        "Valid trips, typed and standardized, each as its first loaded copy.", _TRIP
    ),
    "rejected_trips": TableDescription(
        "Quarantine of all records that break a quality rule, with the reason.", _TRIP
    ),
    "silver_zones": TableDescription(
        "One row per usable zone id, with trimmed and unified labels.", _ZONE
    ),
    "vendor_codes": TableDescription(
        "Hand-kept dictionary of meter vendors, as last loaded.", _CODES
    ),
    "payment_types": TableDescription(
        "Hand-kept dictionary of means of payment, as last loaded.", _CODES
    ),
    "rate_codes": TableDescription(
        "Hand-kept dictionary of tariffs, as last loaded.", _CODES
    ),
    "fact_trips": TableDescription(
        "One row per valid trip, with its measures and nine dimension keys.", _FACT
    ),
    "dim_date": TableDescription(
        "Calendar with one row per day, for pickups and drop-offs.", _DATE
    ),
    "dim_time": TableDescription(
        "Clock with one row per minute, for pickups and drop-offs.", _TIME
    ),
    "dim_zone": TableDescription(
        "Zones in which trips begin and end, with airports flagged.", _ZONE
    ),
    "dim_vendor": TableDescription("Meter vendors that the fact points to.", _CODES),
    "dim_payment_type": TableDescription(
        "Means of payment that the fact points to.", _CODES
    ),
    "dim_rate_code": TableDescription("Tariffs that the fact points to.", _CODES),
}
