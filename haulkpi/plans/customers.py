"""Customer queries: accounts receivable, aging and attribute history."""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulkpi.entities import CUSTOMERS, INVOICES, TICKETS
from haulkpi.operators import customers, receivables
from haulkpi.plans.inputs import AS_OF, FIRST_DAY
from haulkpi.sources.records import RecordReader
from haulkpi.sources.tables import Tables

MONTH_ENDS = tuple(
    date(2024, month, monthrange(2024, month)[1]) for month in range(1, 7)
)


def ar_by_customer(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's open balance by aging bucket, using the latest invoice versions."""
    reader = RecordReader(spark, tables)
    return receivables.ar_by_customer(
        reader.current(INVOICES, *receivables.INVOICE_COLUMNS),
        reader.current(CUSTOMERS, *customers.ATTRIBUTES),
        as_of,
    )


def ar_aging_history(
    spark: SparkSession,
    tables: Tables,
    start_date: date = FIRST_DAY,
    end_date: date = AS_OF,
) -> DataFrame:
    """Reconstruct daily receivables by aging bucket from the invoice version history."""
    return receivables.aging_history(
        _read_invoice_versions(spark, tables), start_date, end_date
    )


def ar_roll_forward(
    spark: SparkSession,
    tables: Tables,
    month_ends: Sequence[date] = MONTH_ENDS,
    months: int = 12,
) -> DataFrame:
    """Forecast aging and payment of the last month-end receivables from historical roll rates."""
    roll_rates = receivables.compute_roll_rates(
        _read_invoice_versions(spark, tables), month_ends
    )
    return receivables.roll_forward(roll_rates, months)


def customer_payment_speed(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's time to pay and on-time payment rate, for setting credit terms."""
    reader = RecordReader(spark, tables)
    versions = reader.narrow_versions(
        INVOICES, *receivables.INVOICE_TERMS, "open_balance"
    )
    return receivables.payment_speed(versions, as_of)


def customer_history(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the SCD Type 2 history of each customer's name, segment and region."""
    return customers.customer_history(
        RecordReader(spark, tables).narrow_versions(CUSTOMERS)
    )


def segment_loads_as_of(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count monthly loads by the customer's segment and region as of the ticket timestamp."""
    reader = RecordReader(spark, tables)
    tickets = reader.current(TICKETS, "customer_id", "ticket_ts")
    return customers.count_loads_by_segment(tickets, reader.narrow_versions(CUSTOMERS))


def _read_invoice_versions(spark: SparkSession, tables: Tables) -> DataFrame:
    return RecordReader(spark, tables).narrow_versions(
        INVOICES, *receivables.INVOICE_COLUMNS
    )
