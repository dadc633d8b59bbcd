"""Test that shuffle partitions stay balanced when a third of all records share every key."""

import json
import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkpi.entities import ENTITIES, Entity
from haulkpi.functions.geo import EARTH_RADIUS_KM
from haulkpi.operators.positions import trip_distances
from haulkpi.plans import find_queries
from tests.builders import utc, write_tables
from tests.measuring import measure_shuffles

RECORDS_PER_ENTITY = 12_000
PARTITIONS = 32

# A balanced partition holds 1/32 of a shuffle. One with all rows of the hot key would hold 1/3.
MAX_PARTITION_SHARE = 0.15

# Smaller shuffles carry daily or hourly aggregates, which do not scale with the input size.
LARGE_SHUFFLE_ROWS = RECORDS_PER_ENTITY // 2

QUERIES = [
    "gold_plant_ops_daily",
    "gold_dispatch_daily",
    "gold_hauler_productivity_daily",
    "dispatch_enriched",
    "pay_reconciliation",
    "order_fulfilment",
    "ar_aging_history",
    "rolling_yard_kpis",
    "yard_occupancy",
    "truck_utilization",
    "gps_trip_distance",
    "customer_history",
    "segment_loads_as_of",
    "weight_corrections",
]


def record(rng: random.Random, entity: Entity, index: int) -> dict:
    """Build a skewed record: a third use the hot key for all IDs, a third for foreign keys only."""
    time = utc("03-01") + timedelta(seconds=rng.uniform(0, 5 * 86400))
    payload = {}
    for field in entity.fields:
        time += timedelta(minutes=rng.randrange(1, 30))
        is_hot = index % 3 == 0 or (index % 3 == 1 and field.name != entity.key)
        text = "hot" if is_hot and field.name.endswith("_id") else str(index)
        value = {"string": text, "double": rng.uniform(1, 80)}.get(
            field.type, time.isoformat()
        )
        payload[field.paths[0]] = value
    return payload


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng, pulled_at = random.Random(9), utc("03-09")
    events = [
        (
            entity.name,
            pulled_at,
            pulled_at,
            pulled_at,
            json.dumps(record(rng, entity, index)),
        )
        for entity in ENTITIES
        for index in range(RECORDS_PER_ENTITY)
    ]
    return str(write_tables(tmp_path_factory.mktemp("hot"), bronze_events=events))


@pytest.fixture(scope="module")
def session(spark):
    """Return a separate session with automatic broadcast joins disabled."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", PARTITIONS)
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return isolated_session


def measure_partition_skew(df: DataFrame) -> list[float]:
    """Run the query and return the largest partition's share of bytes for each large shuffle."""
    large_shuffles = (
        sizes for count, sizes in measure_shuffles(df) if count >= LARGE_SHUFFLE_ROWS
    )
    return [max(sizes) / sum(sizes) for sizes in large_shuffles]


@pytest.mark.parametrize("name", QUERIES)
def test_large_shuffles_are_not_skewed(session, folder, name):
    assert (
        max(measure_partition_skew(find_queries()[name](session, folder)))
        < MAX_PARTITION_SHARE
    )


def test_trip_with_identical_timestamps_is_split_across_partitions(session):
    meridian_points_df = session.range(RECORDS_PER_ENTITY + 1).select(
        F.format_string("E%05d", "id").alias("dispatch_event_id"),
        F.lit("unknown").alias("ticket_id"),
        F.lit(utc("03-01")).alias("event_ts"),
        (F.col("id") / RECORDS_PER_ENTITY).alias("latitude"),
        F.lit(9.0).alias("longitude"),
    )
    assert (
        max(measure_partition_skew(trip_distances(meridian_points_df)))
        < MAX_PARTITION_SHARE
    )
    (trip,) = trip_distances(meridian_points_df).collect()
    assert trip.points == RECORDS_PER_ENTITY + 1
    assert trip.path_km == pytest.approx(math.radians(1) * EARTH_RADIUS_KM)


def test_detects_skew_when_repartitioning_by_hot_key(session, folder):
    tickets_df = find_queries()["silver_tickets"](session, folder)
    assert (
        max(measure_partition_skew(tickets_df.repartition("ticket_id")))
        > MAX_PARTITION_SHARE
    )
