"""Track each delivery against its time limit from a stream of dispatch events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulkpi.entities import DISPATCH_EVENTS
from haulkpi.functions.times import minutes_between
from haulkpi.operators.enrichment import MILESTONE_COLUMNS, aggregate_milestones
from haulkpi.operators.marts import DELIVERY_LIMIT_MINUTES
from haulkpi.operators.silver import parse_typed_rows
from haulkpi.sources.warehouse import Warehouse
from haulkpi.streaming.runner import ChangeLog, start_stream


def start_delivery_tracking(
    bronze: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Track each ticket's first assignment and last proof of delivery, in any arrival order."""
    milestones = aggregate_milestones(
        parse_typed_rows(bronze, DISPATCH_EVENTS, *MILESTONE_COLUMNS)
    )
    return start_stream(
        "deliveries", milestones, warehouse, _milestone_log(warehouse).record, every
    )


def read_deliveries(
    warehouse: Warehouse, limit_minutes: int = DELIVERY_LIMIT_MINUTES
) -> DataFrame:
    """Return each tracked ticket with status ``unassigned``, ``open``, ``on_time`` or ``late``."""
    delivery_minutes = minutes_between("assigned_ts", "pod_ts")
    status = (
        F.when(F.isnull("assigned_ts"), "unassigned")
        .when(F.isnull("pod_ts"), "open")
        .when(delivery_minutes <= limit_minutes, "on_time")
        .otherwise("late")
    )
    milestones = _milestone_log(warehouse).read()
    return milestones.withColumns(
        {"delivery_minutes": delivery_minutes, "status": status}
    )


def _milestone_log(warehouse: Warehouse) -> ChangeLog:
    schema = "ticket_id string, assigned_ts timestamp, pod_ts timestamp"
    return ChangeLog(warehouse, "delivery_milestones", schema, ["ticket_id"])
