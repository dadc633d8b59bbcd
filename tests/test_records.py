"""Test that warehouse queries use materialized tables only while they are up to date."""

import pytest

from haulkpi.entities import ENTITIES
from haulkpi.jobs.modelling import run_models
from haulkpi.plans import find_queries
from haulkpi.plans.inputs import AS_OF
from haulkpi.sources.warehouse import Warehouse
from tests.builders import frame, raw, write_tables
from tests.unruly import generate_fuzz_tables

QUERIES = [
    "silver_tickets",
    "kpi_scorecard",
    "yard_time_trend",
    "alerts_all",
    "load_funnel",
    "ar_by_customer",
]


@pytest.fixture(scope="module")
def base(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("base"), **generate_fuzz_tables(seed=5))


@pytest.fixture(scope="module")
def modelled(spark, base, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")), str(base))
    run_models(warehouse, AS_OF, keep_current=[entity.name for entity in ENTITIES])
    return warehouse


def test_queries_fall_back_to_bronze_when_tables_are_stale(spark, warehouse):
    def ingest_ticket(ticket_id: str, day: str) -> None:
        ticket = raw("tickets", {"id": ticket_id, "ticketTimestamp": day})
        warehouse.table("bronze_events").append(frame(spark, "bronze_events", [ticket]))

    ingest_ticket("modelled", "2024-03-01")
    run_models(warehouse, AS_OF, keep_current=["tickets"])
    ingest_ticket("only landed", "2024-03-02")
    for name in ("silver_tickets", "gold_plant_ops_daily", "dispatch_enriched"):
        assert find_queries()[name](spark, warehouse).count() == 2
