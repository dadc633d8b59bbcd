"""Reconcile each customer's shipped loads with their invoices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulkpi.functions.numbers import or_zero
from haulkpi.operators import marts
from haulkpi.operators.enrichment import UNIT_COLUMNS, with_tons
from haulkpi.operators.relational import union_all

TICKET_COLUMNS = ("customer_id", "status", *UNIT_COLUMNS, *marts.YARD_TIMES)
INVOICE_COLUMNS = ("customer_id", "invoice_date", "invoice_amount")


def reconcile_loads_and_invoices(
    tickets: DataFrame, invoices: DataFrame, conversion_factors: DataFrame
) -> DataFrame:
    """Reconcile current non-void tickets with current invoices, per customer and month.

    Loads may be billed the following month, so ``status`` is ``unbilled`` only if there is no
    invoice in the same or next month, and ``no_loads`` only if there is no load in the same or
    previous month. Rows with a null customer or month are ``unassigned``.
    """
    loads = with_tons(
        tickets.filter(F.col("status") != "VOID"), conversion_factors
    ).select(
        "customer_id",
        marts.service_date(marts.YARD_TIMES).alias("day"),
        "ticket_id",
        "net_tons",
    )
    month_window = Window.partitionBy("customer_id").orderBy(
        F.year("billing_month") * 12 + F.month("billing_month")
    )

    def is_zero_in_range(count_column: str, start: int, end: int) -> Column:
        return F.sum(count_column).over(month_window.rangeBetween(start, end)) == 0

    status = (
        F.when(F.isnull("customer_id") | F.isnull("billing_month"), "unassigned")
        .when(is_zero_in_range("invoices", 0, 1), "unbilled")
        .when(is_zero_in_range("loads", -1, 0), "no_loads")
        .otherwise("matched")
    )
    return (
        union_all([loads, invoices.withColumnRenamed("invoice_date", "day")])
        .groupBy("customer_id", F.trunc("day", "month").alias("billing_month"))
        .agg(
            F.count("ticket_id").alias("loads"),
            or_zero(F.sum("net_tons")).alias("net_tons"),
            (F.count("ticket_id") - F.count("net_tons")).alias("unconverted_loads"),
            F.count("invoice_id").alias("invoices"),
            or_zero(F.sum("invoice_amount")).alias("invoiced_amount"),
        )
        .withColumn("status", status)
    )
