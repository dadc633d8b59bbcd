"""Trip distances and job site clusters from the GPS positions of deduplicated dispatch events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulkpi.functions.geo import distance_km, is_valid_position
from haulkpi.functions.numbers import or_zero
from haulkpi.functions.times import minutes_between
from haulkpi.operators.components import with_connected_component
from haulkpi.operators.enrichment import DELIVERED
from haulkpi.operators.relational import join_dimension, with_range_number
from haulkpi.scratch import materialize

CELLS_PER_DEGREE = 512
MIN_CELL_POINTS = 3

# A cell id is row * _ROW_STEP + column. The row stride exceeds the number of grid columns,
# so ids sort by row, then column, and the grid does not wrap around.
_ROW_STEP = 1024 * CELLS_PER_DEGREE

# Cell id offsets to the east, north-west, north and north-east neighbors.
_FORWARD_NEIGHBOR_OFFSETS = (1, _ROW_STEP - 1, _ROW_STEP, _ROW_STEP + 1)


def trip_distances(events: DataFrame) -> DataFrame:
    """Compute path and straight-line distances for each ticket with at least two positions.

    Points are split into equal-sized ranges, merged into one segment per ticket and range, then
    merged into trips. This avoids sorting a skewed key in a single task, such as a placeholder
    ticket id and timestamp shared by many events.
    """
    point = F.struct("event_ts", "dispatch_event_id", "latitude", "longitude")
    valid_events = _filter_valid_positions(
        events.dropna(subset=["ticket_id", "event_ts"])
    )
    points = with_range_number(
        valid_events, "ticket_id", "event_ts", "dispatch_event_id"
    ).select(
        "ticket_id",
        "range_number",
        point.alias("start"),
        point.alias("end"),
        F.lit(1).alias("points"),
        F.lit(0.0).alias("path_km"),
    )
    trips = _merge_trip_segments(
        _merge_trip_segments(points, ["ticket_id", "range_number"]), ["ticket_id"]
    )
    return trips.filter(F.col("points") >= 2).select(
        "ticket_id",
        "points",
        "path_km",
        F.least(distance_km(F.col("start"), F.col("end")), "path_km").alias(
            "direct_km"
        ),
        minutes_between("start.event_ts", "end.event_ts").alias("trip_minutes"),
    )


def cluster_delivery_sites(
    events: DataFrame, min_points: int = MIN_CELL_POINTS
) -> DataFrame:
    """Cluster adjacent grid cells with at least ``min_points`` proofs of delivery into job sites.

    Each site is identified by the row and column of its min cell id.
    """
    row, column = (
        F.floor(F.col(name) * CELLS_PER_DEGREE) for name in ("latitude", "longitude")
    )
    deliveries = materialize(
        _filter_valid_positions(events.filter(F.col("event_type") == DELIVERED))
        .groupBy((row * _ROW_STEP + column).alias("cell"), "ticket_id")
        .agg(
            F.count("*").alias("points"),
            F.sum("latitude").alias("latitudes"),
            F.sum("longitude").alias("longitudes"),
        )
    )
    dense_cells = (
        deliveries.groupBy("cell")
        .agg(F.sum("points").alias("points"))
        .filter(F.col("points") >= min_points)
        .select("cell")
    )
    neighbor = F.explode(
        F.array(*(F.col("cell") + offset for offset in _FORWARD_NEIGHBOR_OFFSETS))
    )
    edges = dense_cells.withColumn("other", neighbor).join(
        dense_cells.toDF("other"), "other", "left_semi"
    )
    min_cell = F.min("cell")
    point_count = F.sum("points")
    site_row = F.floor(min_cell / _ROW_STEP + 0.5)
    return (
        join_dimension(
            deliveries,
            with_connected_component(dense_cells, "cell", edges),
            "cell",
            "inner",
        )
        .groupBy("component")
        .agg(
            site_row.alias("site_row"),
            (min_cell - site_row * _ROW_STEP).alias("site_col"),
            F.count_distinct("cell").alias("cells"),
            point_count.alias("points"),
            F.count_distinct("ticket_id").alias("tickets"),
            (F.sum("latitudes") / point_count).alias("latitude"),
            (F.sum("longitudes") / point_count).alias("longitude"),
        )
        .drop("component")
    )


def _filter_valid_positions(events: DataFrame) -> DataFrame:
    return events.filter(is_valid_position(F.col("latitude"), F.col("longitude")))


def _merge_trip_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge segments into one per key, adding the distance between consecutive segments."""
    previous_end = F.lag("end").over(Window.partitionBy(*keys).orderBy("start"))
    gap_km = or_zero(distance_km(F.col("previous_end"), F.col("start")))
    return (
        segments.withColumn("previous_end", previous_end)
        .groupBy(*keys)
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("points").alias("points"),
            F.sum(F.col("path_km") + gap_km).alias("path_km"),
        )
    )
