"""The six modelled entities, with their columns and source paths in the raw records."""

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A typed column: the first non-null value at its dotted ``paths``, or else ``default``."""

    name: str
    type: str
    paths: tuple[str, ...]
    default: str | None = None


@dataclass(frozen=True)
class Entity:
    """A record type whose first field is its ID."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def api_type(self) -> str:
        """The entity's type name in the API schema, e.g. ``DispatchEvent``."""
        return self.name.removesuffix("s").title().replace("_", "")

    @property
    def table(self) -> str:
        return f"silver_{self.name}"

    @property
    def current_table(self) -> str:
        return f"current_{self.name}"

    @property
    def unidentified_table(self) -> str:
        return f"unidentified_{self.name}"

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def pick(self, columns: Iterable[str]) -> list[Field]:
        """Return the fields for the given column names, deduplicated, in the requested order."""
        fields_by_name = {field.name: field for field in self.fields}
        return [fields_by_name[name] for name in dict.fromkeys(columns)]


# Source paths list the standard API key first, then the fallback that some installations send.
_UPDATED_AT = Field("updated_at", "timestamp", ("lastUpdatedAt", "updatedAt"))

TICKETS = Entity(
    "tickets",
    (
        Field("ticket_id", "string", ("id", "ticketId")),
        Field("order_id", "string", ("orderId", "order.id")),
        Field("customer_id", "string", ("customerId", "customer.id")),
        Field("location_id", "string", ("locationId", "yardId")),
        Field("lane_id", "string", ("laneId", "scaleLaneId")),
        Field("product_id", "string", ("productId", "product.id")),
        Field("product_name", "string", ("productName", "product.name")),
        Field("unit_of_measure", "string", ("unitOfMeasure", "uom")),
        Field("target_weight", "double", ("targetWeight", "targetNetWeight")),
        Field("net_weight", "double", ("netWeight", "actualNetWeight")),
        Field("check_in_ts", "timestamp", ("checkInTimestamp", "inYard.checkInAt")),
        Field("loaded_ts", "timestamp", ("loadedTimestamp", "loadedAt")),
        Field("ticket_ts", "timestamp", ("ticketTimestamp", "issuedAt")),
        Field(
            "dispatch_assigned_ts",
            "timestamp",
            ("dispatchAssignedTimestamp", "dispatch.assignedAt"),
        ),
        Field("pod_ts", "timestamp", ("podTimestamp", "proofOfDelivery.deliveredAt")),
        Field("status", "string", ("status",), "UNKNOWN"),
        Field("truck_id", "string", ("truckId", "truck.id")),
        Field("hauler_id", "string", ("haulerId", "hauler.id")),
        _UPDATED_AT,
    ),
)

ORDERS = Entity(
    "orders",
    (
        Field("order_id", "string", ("id", "orderId")),
        Field("job_id", "string", ("jobId", "job.id")),
        Field("phase_id", "string", ("phaseId", "phase.id")),
        Field("customer_id", "string", ("customerId", "customer.id")),
        Field("status", "string", ("status",), "UNKNOWN"),
        Field("scheduled_date", "date", ("scheduledDate", "dispatchDate")),
        _UPDATED_AT,
    ),
)

DISPATCH_EVENTS = Entity(
    "dispatch_events",
    (
        Field("dispatch_event_id", "string", ("id", "eventId")),
        Field("ticket_id", "string", ("ticketId", "ticket.id")),
        Field("truck_id", "string", ("truckId", "truck.id")),
        Field("hauler_id", "string", ("haulerId", "hauler.id")),
        Field("event_type", "string", ("eventType",), "UNKNOWN"),
        Field("event_ts", "timestamp", ("eventTimestamp", "createdAt")),
        Field("latitude", "double", ("latitude", "position.latitude")),
        Field("longitude", "double", ("longitude", "position.longitude")),
        _UPDATED_AT,
    ),
)

CUSTOMERS = Entity(
    "customers",
    (
        Field("customer_id", "string", ("id", "customerId")),
        Field("customer_name", "string", ("name", "customerName")),
        Field("customer_segment", "string", ("segment",), "Unclassified"),
        Field("region", "string", ("region",), "Unknown"),
        _UPDATED_AT,
    ),
)

INVOICES = Entity(
    "invoices",
    (
        Field("invoice_id", "string", ("id", "invoiceId")),
        Field("customer_id", "string", ("customerId", "customer.id")),
        Field("invoice_date", "date", ("invoiceDate", "issuedDate")),
        Field("due_date", "date", ("dueDate", "paymentDueDate")),
        Field("invoice_amount", "double", ("amount", "invoiceAmount")),
        Field("open_balance", "double", ("openBalance", "balanceDue")),
        Field("status", "string", ("status",), "UNKNOWN"),
        _UPDATED_AT,
    ),
)

HAULER_PAY = Entity(
    "hauler_pay",
    (
        Field("pay_item_id", "string", ("id", "payItemId")),
        Field("hauler_id", "string", ("haulerId", "hauler.id")),
        Field("ticket_id", "string", ("ticketId", "ticket.id")),
        Field("expected_amount", "double", ("expectedAmount", "calculatedFreight")),
        Field("paid_amount", "double", ("paidAmount", "actualPaidAmount")),
        Field("pay_date", "date", ("payDate", "paidAt")),
        _UPDATED_AT,
    ),
)

ENTITIES = (TICKETS, ORDERS, DISPATCH_EVENTS, CUSTOMERS, INVOICES, HAULER_PAY)
