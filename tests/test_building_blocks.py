"""Test the skew-resistant operators against plain Python reference results."""

import random
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import functions as F

from haulkpi.operators.components import with_connected_component
from haulkpi.operators.positions import cluster_delivery_sites
from haulkpi.operators.running import (
    max_before,
    min_after,
    rows_before,
    with_running_aggregates,
)
from tests.builders import frame, collect_sorted_rows, utc


def test_running_aggregates_carry_across_hour_boundaries(spark):
    rng = random.Random(5)
    rows = [
        (key, utc("03-01") + timedelta(minutes=minute), rng.choice([None, *range(50)]))
        for key, count in (("hot", 200), ("rare", 3), ("single", 1))
        for minute in rng.sample(range(3000), count)
    ]

    def compute_expected(key, time):
        preceding = [value for k, t, value in rows if k == key and t < time]
        following = [
            value for k, t, value in rows if k == key and t > time and value is not None
        ]
        preceding_max = max(
            (value for value in preceding if value is not None), default=None
        )
        return preceding_max, min(following, default=None), len(preceding)

    result_df = with_running_aggregates(
        frame(spark, "key string, time timestamp, value bigint", rows),
        "key",
        "time",
        greatest=max_before(F.col("value")),
        least=min_after(F.col("value")),
        before=rows_before(),
    )
    assert collect_sorted_rows(result_df) == sorted(
        (*row, *compute_expected(*row[:2])) for row in rows
    )


def test_connected_components_of_long_chain_star_cycle_and_isolated_node(spark):
    components = [range(0, 300), range(300, 400), range(400, 405), range(405, 406)]
    edges = [
        *pairwise(components[0]),
        *((leaf, 350) for leaf in components[1]),
        *pairwise([*components[2], 400, 401]),
        (405, None),
    ]
    labeled_df = with_connected_component(
        spark.range(406), "id", frame(spark, "a bigint, b bigint", edges)
    )
    members_df = labeled_df.groupBy("component").agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
    assert collect_sorted_rows(members_df, "ids") == [
        (list(component),) for component in components
    ]


def test_site_clusters_do_not_wrap_at_coordinate_bounds(spark):
    cell_size = 1 / 512
    boundary_points = [
        (10, 180),
        (10 + cell_size, -180),
        (10, -180),
        (-90, -180),
        (90, 180),
    ]
    schema = "ticket_id string, event_type string, latitude double, longitude double"
    events_df = frame(
        spark, schema, [("t", "POD", *point) for point in boundary_points * 3]
    )
    assert collect_sorted_rows(
        cluster_delivery_sites(events_df), "site_row", "site_col", "cells"
    ) == [
        (-46080, -92160, 1),
        (5120, -92160, 2),
        (5120, 92160, 1),
        (46080, 92160, 1),
    ]
