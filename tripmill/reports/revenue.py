"""Reports on revenue, charges and tips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    substring,
    trunc,
    unix_date,
    when,
)

from tripmill.functions.numbers import MONEY_SUM_TYPE, safe_divide, sum_if, total
from tripmill.model.fields import CHARGES
from tripmill.model.gold import with_borough
from tripmill.model.measures import (
    pickup_day,
    pickup_month,
    pickup_period,
    rolled_up_trips_and_revenue,
    trips_and_revenue,
    zone,
)
from tripmill.operators.conform import fill_defaults
from tripmill.operators.quantiles import (
    LOWER_MEDIAN,
    order_statistics,
    upper_median,
    value_counts,
)


def by_month_and_payment(fact: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Aggregate trips, fares, tips and revenue by pickup month and payment type."""
    metrics = {
        "trips": count("*"),
        "fares": total("fare_amount"),
        "tips": total("tip_amount"),
        "revenue": total("total_amount"),
        "mean_total": safe_divide(total("total_amount"), count("*")),
    }
    totals = fact.groupBy(pickup_month(), "payment_type_id").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    enriched = totals.join(payment_types, "payment_type_id", "left")
    return enriched.select(
        "year_month", "payment_type_id", "payment_type_name", *metrics
    )


def cube(fact: DataFrame) -> DataFrame:
    """Aggregate over every combination and subtotal of month, vendor, payment type and rate code.

    The cube expands each input row into sixteen, so trips are first pre-aggregated to zone level.
    """
    code_columns = {
        "vendor_id": "vendor",
        "payment_type_id": "payment_type",
        "rate_code_id": "rate_code",
    }
    dimensions = ["year_month", *code_columns.values()]
    zone_totals = fact.groupBy(pickup_month(), *code_columns, "pickup_location_id").agg(
        *trips_and_revenue(), total("trip_distance_miles").alias("miles")
    )
    trips, revenue = rolled_up_trips_and_revenue()
    zone_count = count_distinct("pickup_location_id").alias("pickup_zones")
    cubed = (
        zone_totals.withColumnsRenamed(code_columns)
        .cube(*dimensions)
        .agg(trips, total("miles").alias("miles"), revenue, zone_count)
    )
    return cubed.withColumns(
        {name: coalesce(col(name).cast("string"), lit("ALL")) for name in dimensions}
    )


def by_charge_type(trips: DataFrame) -> DataFrame:
    """Break down monthly revenue into the nine charge types, with each one's share of revenue."""

    def aggregate_charge(charge: str) -> Column:
        trip_count = count_if(col(charge) != 0)
        return struct(
            lit(charge).alias("charge"),
            trip_count.alias("trips_charged"),
            total(charge).alias("amount"),
        )

    monthly = trips.groupBy(pickup_month()).agg(
        array(*map(aggregate_charge, CHARGES)).alias("charges"),
        total("total_amount").alias("revenue"),
    )
    unpivoted = monthly.select("year_month", inline("charges"), "revenue")
    return unpivoted.withColumn(
        "share_of_revenue", safe_divide("amount", "revenue")
    ).drop("revenue")


def daily_trend(trips: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return trips and revenue for every calendar day, with a 7-day moving average and month-to-date total."""
    daily = trips.groupBy(pickup_day()).agg(*trips_and_revenue())
    series = fill_defaults(
        dim_date.select("date_day").join(daily, "date_day", "left"),
        {"trips": 0, "revenue": 0},
    )
    # Partition the window by month, copying in the previous month's last six days as lookback.
    month_start = trunc("date_day", "month")
    window_months = array_distinct(
        array(month_start, trunc(date_add("date_day", 6), "month"))
    )
    month_window = Window.partitionBy("month").orderBy(unix_date("date_day"))
    is_in_month = col("month") == month_start
    metrics = {
        "mean_revenue_7d": avg(col("revenue").cast("double")).over(
            month_window.rangeBetween(-6, 0)
        ),
        "month_to_date": sum_if(is_in_month, "revenue")
        .over(month_window)
        .cast(MONEY_SUM_TYPE),
    }
    return (
        series.withColumn("month", explode(window_months))
        .withColumns(metrics)
        .filter(is_in_month)
        .drop("month")
    )


def against_prior_year(trips: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Compare each pickup borough's monthly trips and revenue with the same month of the prior year."""
    zone_totals = trips.groupBy(pickup_month(), zone("pickup_location_id")).agg(
        *trips_and_revenue()
    )
    by_borough = with_borough(zone_totals, dim_zone, "pickup_location_id").groupBy(
        "year_month", "borough"
    )
    year = substring("year_month", 1, 4).cast("int")
    month = substring("year_month", 6, 2)
    prior_year_window = (
        Window.partitionBy("borough", month).orderBy(year).rangeBetween(-1, -1)
    )
    prior_metrics = {
        f"prior_{name}": F.max(name).over(prior_year_window)
        for name in ("trips", "revenue")
    }
    comparison = by_borough.agg(*rolled_up_trips_and_revenue()).withColumns(
        prior_metrics
    )
    return comparison.withColumn(
        "revenue_ratio", safe_divide("revenue", "prior_revenue")
    )


def tip_statistics(fact: DataFrame) -> DataFrame:
    """Compute tip counts, totals and rates for positive fares, by payment type, rate code and day period."""
    keys = ["payment_type_id", "rate_code_id", "day_period"]
    tip_rate = when(col("tip_amount") > 0, safe_divide("tip_amount", "fare_amount"))
    paid_trips = fact.filter(col("fare_amount") > 0).select(
        "*", pickup_period(), tip_rate.alias("rate")
    )
    rate_counts = value_counts(
        paid_trips,
        keys,
        "rate",
        total("tip_amount").alias("tips"),
        total("fare_amount").alias("fares"),
    )
    totals = rate_counts.groupBy(*keys).agg(
        F.sum("occurrences").alias("trips"),
        sum_if(isnotnull("rate"), "occurrences").alias("tipped_trips"),
        total("tips").alias("tips"),
        safe_divide(F.sum("tips"), F.sum("fares")).alias("tip_rate"),
    )
    median_bounds = order_statistics(
        rate_counts, keys, "rate", {"lower": LOWER_MEDIAN, "upper": upper_median}
    )
    medians = median_bounds.select(
        *keys, ((col("lower") + col("upper")) / 2).alias("median_tip_rate")
    )
    return totals.join(medians, keys, "left")
