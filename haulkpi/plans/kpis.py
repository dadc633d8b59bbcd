"""The four KPI marts and their drill-down detail rows. Input records are not deduplicated."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulkpi.catalog import BILLING, DISPATCH, HAULERS, PLANT_OPS
from haulkpi.entities import HAULER_PAY, INVOICES, TICKETS
from haulkpi.operators import marts, receivables
from haulkpi.plans.inputs import AS_OF
from haulkpi.scratch import materialize
from haulkpi.sources.records import RecordReader
from haulkpi.sources.tables import Tables


def gold_plant_ops_daily(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return throughput, wait times and load accuracy per day and yard."""
    return RecordReader(spark, tables).mart(PLANT_OPS)


def gold_dispatch_daily(
    spark: SparkSession,
    tables: Tables,
    limit_minutes: int = marts.DELIVERY_LIMIT_MINUTES,
) -> DataFrame:
    """Return delivery time, on-time rate and active fleet size per day and yard."""
    if limit_minutes == marts.DELIVERY_LIMIT_MINUTES:
        return RecordReader(spark, tables).mart(DISPATCH)
    return marts.dispatch_daily(
        _read_tickets(spark, tables, marts.DELIVERY_COLUMNS), limit_minutes
    )


def gold_billing_ar_daily(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Return open receivables by aging bucket as of the given date."""
    return RecordReader(spark, tables).mart(BILLING, as_of)


def gold_hauler_productivity_daily(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return load and truck counts, active minutes and pay accuracy per day and hauler."""
    return RecordReader(spark, tables).mart(HAULERS)


def ticket_yard_metrics(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the plant mart's detail rows with wait times and load variance."""
    return marts.yard_metrics(_read_tickets(spark, tables, marts.YARD_COLUMNS)).select(
        "ticket_id",
        *marts.LANE_DAY_KEY,
        "time_in_yard_minutes",
        "time_to_ticket_minutes",
        "load_variance_pct",
    )


def ticket_delivery_metrics(
    spark: SparkSession,
    tables: Tables,
    limit_minutes: int = marts.DELIVERY_LIMIT_MINUTES,
) -> DataFrame:
    """Return the dispatch mart's detail rows with delivery minutes and an on-time flag."""
    tickets = _read_tickets(spark, tables, marts.DELIVERY_COLUMNS)
    return marts.delivery_metrics(tickets, limit_minutes).select(
        "ticket_id",
        *marts.YARD_DAY_KEY,
        "truck_id",
        "hauler_id",
        "delivery_minutes",
        "on_time_flag",
    )


def invoice_aging(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Return the billing mart's open invoice rows with days overdue and aging bucket."""
    invoices = RecordReader(spark, tables).typed(
        INVOICES, "invoice_id", *receivables.INVOICE_COLUMNS
    )
    return receivables.invoice_aging(invoices, as_of).select(
        "as_of_date",
        "invoice_id",
        "customer_id",
        "open_balance",
        "days_overdue",
        "aging_bucket",
    )


def hauler_activity(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the hauler mart's ticket rows with service date and active delivery minutes."""
    return marts.hauler_activity(
        _read_tickets(spark, tables, marts.HAULER_COLUMNS)
    ).select("ticket_id", *marts.HAULER_DAY_KEY, "truck_id", "active_delivery_minutes")


def lane_hours(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return active hours and ticket row counts per scale lane and day."""
    return marts.lane_hours(_read_tickets(spark, tables, marts.LANE_COLUMNS))


def lane_throughput(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return tickets per lane-hour, counting each lane's hours once rather than once per row."""
    return marts.lane_throughput(_read_tickets(spark, tables, marts.YARD_COLUMNS))


def hauler_pay_daily(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return expected and paid amounts per pay date and hauler, including days without loads."""
    return marts.hauler_pay_daily(_read_hauler_pay(spark, tables))


def ticket_lane_join(spark: SparkSession, tables: Tables) -> DataFrame:
    """Join each ticket row to the lane hours it contributes to the plant mart's total."""
    tickets = materialize(
        _read_tickets(spark, tables, ("ticket_id", *marts.LANE_COLUMNS))
    )
    return marts.with_lane_hours(tickets).select(
        "ticket_id", *marts.LANE_DAY_KEY, "active_hours", "lane_tickets"
    )


def hauler_pay_join(spark: SparkSession, tables: Tables) -> DataFrame:
    """Join each ticket row to its hauler's daily pay, as used in the hauler mart."""
    tickets = _read_tickets(spark, tables, marts.HAULER_COLUMNS)
    return marts.with_daily_pay(tickets, _read_hauler_pay(spark, tables)).select(
        "ticket_id", *marts.HAULER_DAY_KEY, "expected_pay", "paid_pay"
    )


def _read_tickets(
    spark: SparkSession, tables: Tables, columns: tuple[str, ...]
) -> DataFrame:
    return RecordReader(spark, tables).typed(TICKETS, *columns)


def _read_hauler_pay(spark: SparkSession, tables: Tables) -> DataFrame:
    return RecordReader(spark, tables).typed(HAULER_PAY, *marts.PAY_COLUMNS)
