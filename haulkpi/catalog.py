"""Names and schemas of the stored tables. Schemas are never inferred from data."""

from dataclasses import dataclass

from haulkpi.entities import ENTITIES


@dataclass(frozen=True)
class MartSpec:
    """A KPI table keyed by date and an optional group. Measures are ``(name, type)`` pairs."""

    name: str
    date: str
    group: str | None
    measures: tuple[tuple[str, str], ...]

    @property
    def keys(self) -> list[str]:
        return [self.date, self.group] if self.group else [self.date]

    @property
    def schema(self) -> str:
        columns = [*zip(self.keys, ("date", "string")), *self.measures]
        return ", ".join(f"{name} {data_type}" for name, data_type in columns)


PLANT_OPS = MartSpec(
    "gold_plant_ops_daily",
    "service_date",
    "location_id",
    (
        ("tickets_count", "bigint"),
        ("avg_time_in_yard_minutes", "double"),
        ("avg_time_to_ticket_minutes", "double"),
        ("avg_load_variance_pct", "double"),
        ("high_variance_rate", "double"),
        ("active_lanes", "bigint"),
        ("total_lane_hours", "bigint"),
        ("tickets_per_lane_hour", "double"),
    ),
)

DISPATCH = MartSpec(
    "gold_dispatch_daily",
    "service_date",
    "location_id",
    (
        ("deliveries", "bigint"),
        ("avg_delivery_minutes", "double"),
        ("on_time_delivery_rate", "double"),
        ("active_trucks", "bigint"),
        ("active_haulers", "bigint"),
    ),
)

BILLING = MartSpec(
    "gold_billing_ar_daily",
    "as_of_date",
    None,
    (
        ("total_open_ar", "double"),
        ("ar_current", "double"),
        ("ar_1_30", "double"),
        ("ar_31_60", "double"),
        ("ar_61_90", "double"),
        ("ar_90_plus", "double"),
        ("customers_with_open_ar", "bigint"),
    ),
)

HAULERS = MartSpec(
    "gold_hauler_productivity_daily",
    "service_date",
    "hauler_id",
    (
        ("loads_completed", "bigint"),
        ("trucks_used", "bigint"),
        ("active_delivery_minutes", "bigint"),
        ("expected_pay", "double"),
        ("paid_pay", "double"),
        ("pay_variance_pct", "double"),
    ),
)

MARTS = (PLANT_OPS, DISPATCH, BILLING, HAULERS)

MODEL_TABLES = (*(entity.table for entity in ENTITIES), *(mart.name for mart in MARTS))

# Key columns of a sync window and of a fetch (one cursor chain within a window).
WINDOW_KEYS = ["entity", "window_start", "window_end"]
FETCH_KEYS = [*WINDOW_KEYS, "shard_id"]

INPUT_TABLES = {
    "bronze_events": (
        "entity string, pulled_at timestamp, window_start timestamp, window_end timestamp, "
        "record_json string, record_updated_at timestamp"
    ),
    "api_pages": (
        "request_id bigint, entity string, window_start timestamp, window_end timestamp, "
        "shard_id bigint, after_cursor string, attempt int, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "entity_feeds": (
        "entity string, root_path string, page_info_path string, updated_at_field string"
    ),
    "sync_state": "entity string, last_synced_at timestamp",
    "schema_snapshots": (
        "snapshot_id bigint, baseline_id bigint, environment string, taken_at timestamp, "
        "body string"
    ),
    "alert_events": "alert_name string, severity string, details string, triggered_at timestamp",
    "unit_factors": (
        "factor_id bigint, product_id string, unit_of_measure string, tons_per_unit double"
    ),
}

SCHEMAS = {
    **INPUT_TABLES,
    "sync_log": (
        "entity string, window_start timestamp, window_end timestamp, outcome string, "
        "landed boolean, rows_landed bigint, run_at timestamp"
    ),
    "open_ar_totals": "customer_id string, due_date date, open_balance double",
    **{entity.table: entity.schema for entity in ENTITIES},
    **{mart.name: mart.schema for mart in MARTS},
    **{
        name: f"{entity.schema}, pulled_at timestamp, record_json string"
        for entity in ENTITIES
        for name in (entity.current_table, entity.unidentified_table)
    },
}
