"""Test that sketch-based estimates stay within their error bounds of the exact values."""

from math import ceil, floor

import pytest

from haulkpi.operators.yards import PERCENTILES
from haulkpi.plans.fleet import approx_active_fleet
from haulkpi.plans.sql import render_sql
from haulkpi.plans.yards import approx_duration_percentiles
from tests.builders import collect_sorted_rows, write_tables
from tests.comparing import run_sql
from tests.unruly import generate_fuzz_tables


@pytest.fixture(params=["ordinary", "unruly"])
def folder(request, data_root, tmp_path):
    if request.param == "ordinary":
        return data_root / "sf0.1"
    return write_tables(tmp_path, **generate_fuzz_tables(seed=5))


def index_by_key(rows):
    return {tuple(row)[:2]: tuple(row)[2:] for row in rows}


def query_exact_values(sql, data_dir):
    return index_by_key(row.values() for row in run_sql(sql, data_dir).to_pylist())


def test_percentiles_are_within_rank_error(spark, folder):
    sql = f"""
        SELECT location_id, metric, list(minutes ORDER BY minutes)
        FROM ({render_sql("loads")}) UNPIVOT (minutes FOR metric IN (
          yard_minutes AS time_in_yard, ticket_minutes AS time_to_ticket,
          delivery_minutes AS delivery))
        GROUP BY ALL
    """
    expected = query_exact_values(sql, folder)
    estimates = index_by_key(
        collect_sorted_rows(approx_duration_percentiles(spark, str(folder)))
    )
    assert estimates.keys() == expected.keys()
    for key, (count, *percentiles) in estimates.items():
        (values,) = expected[key]
        assert count == len(values)
        for quantile, estimate in zip(PERCENTILES.values(), percentiles):
            min_rank = max(floor((quantile - 0.005) * count), 1)
            assert estimate in values[min_rank - 1 : ceil((quantile + 0.005) * count)]


def test_distinct_counts_are_within_five_percent(spark, folder):
    sql = f"""
        SELECT date_trunc('month', service_date)::DATE AS service_month, location_id, count(*),
               count(DISTINCT ticket_id), count(DISTINCT truck_id), count(DISTINCT hauler_id)
        FROM ({render_sql("ticket_delivery_metrics")})
        GROUP BY CUBE (service_month, location_id)
    """
    expected = query_exact_values(sql, folder)
    estimates = index_by_key(
        collect_sorted_rows(approx_active_fleet(spark, str(folder)))
    )
    assert estimates.keys() == expected.keys()
    for key, (row_count, *distinct_counts) in estimates.items():
        assert row_count == expected[key][0]
        assert distinct_counts == pytest.approx(expected[key][1:], rel=0.05)
