"""Group near-duplicate trips that were resent with slightly different timestamps.

Two trips are linked if their match columns are equal and both timestamps are within a tolerance.
Enumerating linked pairs would be quadratic in a busy minute, so trips are bucketed into a grid
instead: pickup time on x, drop-off time on y, with the cell size equal to the tolerance. All trips
in a cell are linked to each other, and any other link must be to one of the eight adjacent cells.
The result is a sparse graph of cells whose connected components are the near-duplicate groups.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from tripmill.functions.numbers import integer_divide
from tripmill.functions.times import MICROS_PER_SECOND, wall_clock_micros
from tripmill.model.fields import ROUTE_COLUMNS
from tripmill.operators.graphs import connected_components
from tripmill.operators.joins import join_group_summary, broadcast_if_small
from tripmill.sources.scratch import materialize

_MATCH_COLUMNS = (*ROUTE_COLUMNS, "trip_distance_miles", "fare_amount", "vendor_id")
_CELL_KEY = ["ride", "column", "row"]
# Links are symmetric, so four of the eight directions cover every adjacent pair.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))
_COLUMNS_PER_STRIP = 1024


def _assign_grid_cells(trips: DataFrame, cell_size: int) -> DataFrame:
    # concat_ws skips nulls. Only vendor_id is nullable and it comes last, so the key stays unambiguous.
    blocking_key = concat_ws("|", *_MATCH_COLUMNS)
    x = wall_clock_micros(col("pickup_datetime"))
    y = wall_clock_micros(col("dropoff_datetime"))
    points = materialize(
        trips.select("trip_id", blocking_key.alias("ride"), x.alias("x"), y.alias("y"))
    )
    return points.withColumns(
        {
            "column": integer_divide(col("x"), cell_size),
            "row": integer_divide(col("y"), cell_size),
        }
    )


def _find_candidate_cells(points: DataFrame) -> DataFrame:
    """Return cells that may contain near-duplicates, each with its bounding box and lowest `trip_id` as its ID.

    Nearly all trips have no other trip in the same or an adjacent grid column, so one sort prunes them.
    The sort is partitioned into strips of columns, whose size is bounded by the 24-hour trip duration limit.
    Cells on a strip boundary are always retained.
    """
    cells = points.groupBy(*_CELL_KEY).agg(
        F.min("trip_id").alias("cell"),
        count("*").alias("trips"),
        *(F.min(axis).alias(f"min_{axis}") for axis in "xy"),
        *(F.max(axis).alias(f"max_{axis}") for axis in "xy"),
    )
    column = col("column")
    strip_window = Window.partitionBy(
        "ride", integer_divide(column, _COLUMNS_PER_STRIP)
    ).orderBy(column)
    has_neighbour = (column - lag(column).over(strip_window) <= 1) | (
        lead(column).over(strip_window) - column <= 1
    )
    on_boundary = (column % _COLUMNS_PER_STRIP).isin(0, _COLUMNS_PER_STRIP - 1)
    return (
        cells.withColumn("keep", (col("trips") > 1) | has_neighbour | on_boundary)
        .filter("keep")
        .drop("keep")
    )


def _find_close_cell_pairs(cells: DataFrame, cell_size: int) -> DataFrame:
    """Return pairs of adjacent cells (`near`, `far`) whose bounding boxes are within the tolerance.

    This guarantees a link, except for diagonal pairs where a cell contains several trips: the closest
    pickup and the closest drop-off may then belong to different trips. `proven` is false for such pairs.
    """
    offsets = array(
        *(
            struct(lit(dx).alias("across"), lit(dy).alias("up"))
            for dx, dy in _NEIGHBOUR_OFFSETS
        )
    )
    probes = cells.select(*_CELL_KEY, struct("*").alias("near"), inline(offsets))
    probes = probes.withColumns(
        {"column": col("column") + col("across"), "row": col("row") + col("up")}
    )
    pairs = probes.join(cells.select(*_CELL_KEY, struct("*").alias("far")), _CELL_KEY)
    near, far = col("near"), col("far")
    box_distance = greatest(
        far.min_x - near.max_x, far.min_y - near.max_y, near.min_y - far.max_y
    )
    is_confirmed = (col("across") * col("up") == 0) | (near.trips + far.trips == 2)
    return pairs.filter(box_distance <= cell_size).select(
        near.cell.alias("source"),
        far.cell.alias("target"),
        "near",
        "far",
        "up",
        is_confirmed.alias("proven"),
    )


def _find_diagonal_links(
    pairs: DataFrame, points: DataFrame, cell_size: int
) -> DataFrame:
    """Return the diagonal cell pairs that are linked, using a sweep line over their distinct pickup times.

    The `far` cell is translated onto the `near` cell, with y negated if it lies below. The cells are
    linked if some `far` trip is less than or equal to some `near` trip in both coordinates.
    """
    cell_structs = (
        struct(
            *(col(side)[name].alias(name) for name in _CELL_KEY),
            lit(shift).alias("shift"),
        )
        for side, shift in (("near", 0), ("far", cell_size))
    )
    pair_cells = pairs.select("source", "target", "up", inline(array(*cell_structs)))
    dropoff_ranges = points.groupBy(*_CELL_KEY, "x").agg(
        F.min("y").alias("low"), F.max("y").alias("high")
    )
    y_bounds = [col(bound) * col("up") - col("shift") for bound in ("low", "high")]
    is_far = col("shift") > 0
    sweep_window = Window.partitionBy("source", "target").orderBy(
        col("x") - col("shift")
    )
    is_linked = F.min(when(is_far, least(*y_bounds))).over(sweep_window) <= when(
        ~is_far, greatest(*y_bounds)
    )
    flagged = dropoff_ranges.join(broadcast_if_small(pair_cells), _CELL_KEY).withColumn(
        "linked", is_linked
    )
    return flagged.filter("linked").select("source", "target").distinct()


def group_near_duplicates(trips: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Group linked Silver trips transitively and return each with its group's lowest `trip_id` and size."""
    cell_size = tolerance_seconds * MICROS_PER_SECOND
    points = _assign_grid_cells(trips, cell_size)
    cells = materialize(_find_candidate_cells(points))
    pairs = materialize(_find_close_cell_pairs(cells, cell_size))
    edges = pairs.filter("proven").select("source", "target")
    unconfirmed_pairs = pairs.filter("NOT proven")
    if not unconfirmed_pairs.isEmpty():
        edges = edges.union(_find_diagonal_links(unconfirmed_pairs, points, cell_size))

    components = connected_components(edges).withColumnRenamed("node", "cell")
    cells = materialize(
        cells.join(components, "cell", "left").withColumn(
            "component", coalesce("component", "cell")
        )
    )
    groups = cells.groupBy("component").agg(
        F.min("cell").alias("group_id"), F.sum("trips").alias("group_size")
    )
    grouped_cells = join_group_summary(
        cells, groups, ["component"], spread_by=["cell"]
    ).filter("group_size > 1")
    members = join_group_summary(
        points,
        grouped_cells.select(*_CELL_KEY, "group_id", "group_size"),
        _CELL_KEY,
        spread_by=["trip_id"],
    )
    return members.filter(isnotnull("group_id")).select(
        "trip_id", "group_id", "group_size"
    )
