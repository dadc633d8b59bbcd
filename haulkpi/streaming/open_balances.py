"""Keep each customer's open balance up to date as invoice versions arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulkpi.entities import INVOICES
from haulkpi.operators.receivables import INVOICE_COLUMNS
from haulkpi.operators.relational import split_by_key_bitmap, union_all
from haulkpi.operators.silver import get_latest_records
from haulkpi.session import cached
from haulkpi.sources.warehouse import Warehouse
from haulkpi.streaming.runner import ChangeLog, start_stream

_IS_OPEN = "open_balance > 0"


def open_balances(warehouse: Warehouse) -> ChangeLog:
    """Return the balance change log, which reads as one row per customer with open invoices."""
    schema = "customer_id string, open_invoices bigint, total_open_ar double, oldest_due_date date"
    has_open_invoices = "open_invoices > 0"
    return ChangeLog(
        warehouse, "open_balances", schema, ["customer_id"], exists=has_open_invoices
    )


def start_open_balances(
    bronze: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update ``open_balances`` after each micro-batch.

    The state store holds the latest version of every invoice, so a late-arriving older version has
    no effect. Each micro-batch writes only the changed invoices and the balances of their previous
    and current customers, and shuffles only those customers' invoices.
    """
    schema = "invoice_id string, customer_id string, due_date date, open_balance double"
    open_invoices = ChangeLog(
        warehouse, "open_invoices", schema, ["invoice_id"], exists=_IS_OPEN
    )

    def update_balances(changed_invoices: DataFrame, batch_id: int) -> None:
        # Write balances first: upserting the invoices loses their previous customer ids.
        with cached(changed_invoices):
            balances = _changed_balances(open_invoices.read(), changed_invoices)
            open_balances(warehouse).record(balances, batch_id)
            open_invoices.record(changed_invoices, batch_id)

    invoices = get_latest_records(bronze, INVOICES, *INVOICE_COLUMNS)
    return start_stream("open_balances", invoices, warehouse, update_balances, every)


def _changed_balances(
    stored_invoices: DataFrame, changed_invoices: DataFrame
) -> DataFrame:
    """Recompute balances for the previous and current customers of changed invoices, even if zero."""
    maybe_replaced, _ = split_by_key_bitmap(
        stored_invoices, ["invoice_id"], changed_invoices.select("invoice_id")
    )
    affected_customers = union_all([maybe_replaced, changed_invoices]).select(
        "customer_id"
    )
    customer_invoices, _ = split_by_key_bitmap(
        stored_invoices, ["customer_id"], affected_customers
    )
    replaced_flags = changed_invoices.select(
        "invoice_id", F.lit(True).alias("is_replaced")
    )
    is_outstanding = F.expr(_IS_OPEN) & F.isnull("is_replaced")
    return (
        union_all(
            [
                customer_invoices.join(replaced_flags, "invoice_id", "left"),
                changed_invoices,
            ]
        )
        .groupBy("customer_id")
        .agg(
            F.count_if(is_outstanding).alias("open_invoices"),
            F.sum(F.when(is_outstanding, F.col("open_balance"))).alias("total_open_ar"),
            F.min(F.when(is_outstanding, F.col("due_date"))).alias("oldest_due_date"),
        )
    )
