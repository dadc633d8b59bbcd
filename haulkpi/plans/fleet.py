"""Fleet queries: truck utilization, hauler rankings, fleet size and GPS analytics."""

from pyspark.sql import DataFrame, SparkSession

from haulkpi.entities import DISPATCH_EVENTS, HAULER_PAY, TICKETS
from haulkpi.operators import fleet, marts, positions
from haulkpi.operators.enrichment import PAY_ITEM_COLUMNS
from haulkpi.sources.records import RecordReader
from haulkpi.sources.tables import Tables


def truck_utilization(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each truck's busy and idle minutes per day."""
    columns = ("truck_id", "dispatch_assigned_ts", "pod_ts")
    return fleet.truck_utilization(
        RecordReader(spark, tables).current(TICKETS, *columns)
    )


def hauler_ranking(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rank haulers by monthly load count, with their on-time rate and pay accuracy."""
    reader = RecordReader(spark, tables)
    return fleet.hauler_ranking(
        reader.current(
            TICKETS, "hauler_id", "dispatch_assigned_ts", *marts.HAULER_TIMES
        ),
        reader.current(HAULER_PAY, *PAY_ITEM_COLUMNS),
    )


def approx_active_fleet(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate distinct deliveries, trucks and haulers, since daily counts are not additive."""
    tickets = RecordReader(spark, tables).typed(TICKETS, *marts.DELIVERY_COLUMNS)
    return fleet.estimate_active_fleet(tickets)


def hauler_fleet_groups(spark: SparkSession, tables: Tables) -> DataFrame:
    """Group haulers that share trucks, so that no truck is double-counted."""
    return fleet.find_fleet_groups(
        RecordReader(spark, tables).current(TICKETS, "hauler_id", "truck_id")
    )


def gps_trip_distance(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the trip distance and duration for each ticket."""
    return positions.trip_distances(_read_positions(spark, tables, "event_ts"))


def delivery_sites(spark: SparkSession, tables: Tables) -> DataFrame:
    """Identify job sites by clustering proof-of-delivery positions."""
    return positions.cluster_delivery_sites(
        _read_positions(spark, tables, "event_type")
    )


def _read_positions(spark: SparkSession, tables: Tables, extra_col: str) -> DataFrame:
    reader = RecordReader(spark, tables)
    return reader.current(
        DISPATCH_EVENTS, "ticket_id", "latitude", "longitude", extra_col
    )
